"""Shared test session and the hand-made fixture.

The fixture is a small set of rows, made up for the tests, aimed at the edge
cases of the reports: rows exactly on both window ends, NULL and empty
channels, placeholders, deleted circles, first rows that are not the
earliest by time, categories that share a name and a NULL category name.
Its run time is 10000, so the window is 6400 < t < 10000.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerpulse.sources.tables import tables_from_rows

AS_OF = 10000


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerpulse-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerpulse-run-")


# Rows in declared column order (see ledgerpulse.sources.tables.SCHEMAS).
HAND_ROWS = {
    "user_info": [
        (1, "web", 1000), (2, "mini", 7000), (3, "ads", 7100), (4, "mini", 8000),
        (5, "mini", 8100), (6, "", 8200), (7, "old", 6400), (8, None, 9000),
        (9, "ads", 10000), (10, "ghost", 9100),
    ],
    "circles": [
        (100, 1, 1, 0, 6500, "home"), (101, 7, 2, 0, 6400, "team"),
        (102, 1, 1, 1, 7500, "gone"), (103, 6, 2, 0, 8150, "early"),
        (104, 9, 3, 0, 10000, "edge"), (105, 3, 3, 0, 9050, "empty"),
    ],
    "memberships": [
        (1, 7, 101, 7, 0, 6400), (2, 1, 100, 1, 0, 6500), (3, 2, 100, 1, 0, 7000),
        (4, 3, 100, 1, 0, 7100), (5, 1, 102, 1, 0, 7500), (6, 4, 100, 2, 0, 8050),
        (7, 5, 100, 2, 0, 8100), (8, 6, 103, 6, 0, 8300), (9, 8, 101, 7, 0, 9000),
        (10, 10, 105, 3, 1, 9100), (11, 4, 102, 1, 0, 8000), (12, 11, 100, 0, 1, 9200),
        (13, 11, 103, 6, 0, 9300), (14, 9, 100, 4, 0, 10000),
    ],
    "charges": [
        (1, 1, 100, 1, 0, 7000, 7000, "lunch"), (1, 1, 100, 1, 0, 7000, 7000, "lunch"),
        (2, 1, 100, 2, 0, 3000, 7200, ""), (3, 2, 100, 1, 1, 8000, 8000, None),
        (4, 2, 100, 3, 0, 9000, 6400, "cab"), (5, 3, 100, 5, 0, 10000, 9500, "?"),
        (6, 12, None, 1, 0, 9000, 9000, "x"), (7, 4, 102, 99, 0, 9999, 9999, "y"),
    ],
    "charge_categories": [(1, "food"), (2, "food"), (3, "taxi"), (4, "rent"), (5, None)],
    "circle_classes": [(1, "school"), (2, "team"), (3, "party"), (4, "trip")],
    "app_sessions": [
        (1, 1, "c", 5000), (2, 2, "a", 5000), (3, 2, "b", 5100), (4, 3, "", 5200),
        (5, 4, None, 5300), (6, 5, " ", 5400),
    ],
    "circle_charges": [(100, 1, 1), (100, 2, 1), (101, 3, 7), (102, 4, 1)],
}


@pytest.fixture(scope="session")
def hand(spark):
    return tables_from_rows(spark, HAND_ROWS)
