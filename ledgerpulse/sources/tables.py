"""Input tables of the shared-ledger app: declared schemas and typed loading.

Every job reads its inputs through :func:`load_tables`, which checks each
Parquet file's column types against the declared schema and fails fast on a
mismatch instead of letting a comparison silently change meaning (a numeric id
compared with a string, for example).  No row is filtered, cleaned or
de-duplicated at load time: each report applies its own flags, so the raw rows
must reach every report unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column types of the eight raw tables, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "user_info": _schema(("user_id", L), ("reg_from", S), ("reg_time", L)),
    "circles": _schema(
        ("account_id", L), ("create_user_id", L), ("cate_class_id", L),
        ("is_delete", I), ("create_time", L), ("title", S),
    ),
    "memberships": _schema(
        ("id", L), ("user_id", L), ("account_id", L), ("invite_user_id", L),
        ("is_dummy", I), ("create_time", L),
    ),
    "charges": _schema(
        ("charge_id", L), ("user_id", L), ("account_id", L), ("cate_fid", L),
        ("is_delete", I), ("charge_time", L), ("add_time", L), ("remark", S),
    ),
    "circle_charges": _schema(("account_id", L), ("charge_id", L), ("user_id", L)),
    "app_sessions": _schema(
        ("session_id", L), ("user_id", L), ("device_id", S), ("start_time", L),
    ),
    "charge_categories": _schema(("id", L), ("name", S)),
    "circle_classes": _schema(("id", L), ("name", S)),
}

#: Tables that record every value a flag has had: the table they belong to, its key, their key, and the flag.
FLAG_HISTORIES = {
    "circle_history": ("circles", "account_id", "account_id", "is_delete"),
    "membership_history": ("memberships", "id", "membership_id", "is_dummy"),
    "charge_history": ("charges", "charge_id", "charge_id", "is_delete"),
}
HISTORY_SCHEMAS = {
    name: _schema(("version_id", L), (key, L), (flag, I), ("valid_from", L))
    for name, (_, _, key, flag) in FLAG_HISTORIES.items()
}


class SchemaMismatch(TypeError):
    """A stored column is missing or has another type than declared."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` restricted to the declared columns, or raise on a type mismatch."""
    declared = SCHEMAS.get(name) or HISTORY_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``{path}/{name}.parquet`` and check it against the declared schema."""
    return check_schema(name, spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet"))


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one run, each a lazily read DataFrame."""

    user_info: DataFrame
    circles: DataFrame
    memberships: DataFrame
    charges: DataFrame
    circle_charges: DataFrame
    app_sessions: DataFrame
    charge_categories: DataFrame
    circle_classes: DataFrame
    circle_history: DataFrame | None = None
    membership_history: DataFrame | None = None
    charge_history: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.memberships.sparkSession


class StoredTables:
    """The raw tables in a folder, each opened and checked when it is first asked for.

    A flag history that the folder lacks is None.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, path

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS and name not in FLAG_HISTORIES:
            raise AttributeError(name)
        try:
            table = read_table(self.spark, self._path, name)
        except AnalysisException as error:
            if name in SCHEMAS or error.getCondition() != "PATH_NOT_FOUND":
                raise
            table = None
        setattr(self, name, table)
        return table


def load_tables(spark: SparkSession, path: str) -> Tables | StoredTables:
    """The raw tables of a folder of ``<name>.parquet`` files; a job opens only those that it reads."""
    return StoredTables(spark, path)


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build :class:`Tables` from ready DataFrames (checked like stored ones)."""
    return Tables(**{name: check_schema(name, frames[name]) for name in SCHEMAS})


def tables_from_rows(spark: SparkSession, rows: dict[str, list[tuple]]) -> Tables:
    """Build :class:`Tables` from Python rows in declared column order; missing tables are empty."""
    frames = {
        name: spark.createDataFrame(rows.get(name, []), schema=schema)
        for name, schema in (SCHEMAS | HISTORY_SCHEMAS).items()
    }
    return Tables(**frames)


# The column that dates each row's arrival in a table (NULL: undated).
ARRIVAL = {
    "user_info": "reg_time",
    "circles": "create_time",
    "memberships": "create_time",
    "charges": "add_time",
    "app_sessions": "start_time",
}


def flags_as_of(rows: DataFrame, history: DataFrame, name: str, as_of: int) -> DataFrame:
    """``rows`` with the flag value that each item had just before ``as_of``.

    ``history`` is the flag history called ``name``.  The last version before
    ``as_of`` holds, the later ``version_id`` where two start together.  Items
    without one keep their present value.
    """
    _, key, versioned, flag = FLAG_HISTORIES[name]
    past = history.filter(F.col("valid_from") < as_of).groupBy(F.col(versioned).alias("versioned")).agg(
        F.max_by(flag, F.struct("valid_from", "version_id")).alias("past_flag"))
    joined = rows.join(materialize(past), F.col(key) == F.col("versioned"), "left")
    return joined.withColumn(flag, F.coalesce("past_flag", flag)).select(rows.columns)


class PastTables:
    """The raw tables as they stood at a past time, each worked out when it is first asked for."""

    def __init__(self, t: Tables | StoredTables, as_of: int):
        self.spark, self._present, self._as_of = t.spark, t, as_of

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = getattr(self._present, name)
        if name == "circle_charges":
            rows = rows.join(self.charges.select("charge_id").distinct(), "charge_id", "left_semi")
        if name in ARRIVAL:
            arrived = F.col(ARRIVAL[name])
            rows = rows.filter(arrived.isNull() | (arrived < self._as_of))
        for history, (table, *_) in FLAG_HISTORIES.items():
            if table == name and getattr(self._present, history) is not None:
                rows = flags_as_of(rows, getattr(self._present, history), history, self._as_of)
        setattr(self, name, rows)
        return rows


def tables_as_of(t: Tables | StoredTables, as_of: int) -> PastTables:
    """The tables as they stood at ``as_of``: the rows that had arrived before it, with their flags of that time.

    A user, circle, membership, charge or session exists from its
    registration, creation, entry or start time on; participant rows follow
    their charge; the two dimension tables are taken as they are.  Undated rows
    (a NULL arrival time) are kept, since nothing shows they came later.  Where
    a flag history is missing, its flags keep their present values.
    """
    return PastTables(t, as_of)
