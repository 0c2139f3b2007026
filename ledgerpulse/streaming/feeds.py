"""Streaming sources and result tables for continuously maintained reports.

Sources: each raw table is read as an unbounded stream of appended Parquet
files with its declared schema.  A table stored as ``<folder>/<name>.parquet``
is watched through its folder with a file-name filter; a feed that arrives
as many files in a folder of its own is watched with a wildcard.

Result tables: a streaming aggregate in *update* mode emits, per micro-batch,
the new totals of the keys that changed.  ``write_slice`` stores each
batch's rows in a slice named after the batch id, replacing that slice if the
batch is delivered again after a failure, and ``read_latest`` reads the table as the latest
row per key.  Together with the query's checkpoint this makes every batch
count exactly once across stops and restarts.

A stream that emits every row once, such as a de-duplicated feed, needs no such
look-up: its slices are the table (``read_slices``).
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.sinks import TableStore, qualified
from ..sources.tables import SCHEMAS

BATCH = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the appended files of table ``name`` found in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", file_glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_home(spark: SparkSession, store: str | None, report: str, source: str) -> str:
    """Folder holding a report's result and checkpoint, one per source folder."""
    digest = hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:12]
    return TableStore(spark, store).path(f"streams/{report}-{digest}")


def write_slice(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows, replacing them if the batch was delivered before."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def read_slices(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows stored under ``path`` with their ``batch_id``; none before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0))


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The row of each key's last batch."""
    rows = read_slices(spark, path, schema)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("latest"))
    return latest.select(*keys, "latest.*")


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a resumable, bounded run)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
