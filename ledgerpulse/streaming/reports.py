"""Continuously maintained growth counts and de-duplicated ledger tables.

Every report here is a Structured Streaming query over appended input files:

* Distinct counts are kept exact under late and replayed rows by
  de-duplicating the counted elements in streaming state (no watermark, so no
  row is ever dropped for lateness) and counting the survivors in an update-
  mode aggregate.  Two distinct counts in one report share one state by
  tagging each element with the count it belongs to.
* Upserts keep the first row of every key; later rows of a key are identical
  copies, so keeping the first equals replacing it.
* Sign-up conversion keeps two de-duplicated feeds, sign-ups and users of the
  native app, and joins them when the report is read, so it does not matter
  which arrives first.

Each query runs until the available input is processed (``availableNow``) and
keeps its progress in a checkpoint, so a later run resumes where the last
stopped.
Large state belongs in the RocksDB state store on a cluster
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..sources.tables import read_table
from .feeds import read_latest, read_slices, run_available, stream_home, table_stream, write_slice

HOUR = 3600


def _hour(c: str) -> Column:
    return (F.col(c) - F.pmod(F.col(c), F.lit(HOUR))).alias("hour_start")


def _tagged(*pairs: tuple[str, Column]) -> Column:
    """Elements to count distinctly, each tagged with the count it belongs to; NULL elements dropped."""
    arr = F.array(*[F.struct(F.lit(tag).alias("kind"), v.cast("long").alias("v")) for tag, v in pairs])
    return F.explode(F.filter(arr, lambda e: e["v"].isNotNull())).alias("e")


def _count(tag: str, name: str) -> Column:
    return F.sum(F.when(F.col("kind") == tag, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name)


def _run_aggregate(spark: SparkSession, agg: DataFrame, home: str, keys: list[str], schema: str) -> DataFrame:
    _run_into(agg.writeStream.outputMode("update"), f"{home}/result", f"{home}/_checkpoint")
    return read_latest(spark, f"{home}/result", keys, schema).select(agg.columns)


def _run_into(writer: DataStreamWriter, path: str, checkpoint: str) -> None:
    run_available(writer.foreachBatch(lambda rows, batch_id: write_slice(rows, path, batch_id)), checkpoint)


def _source(spark, path, name, file_glob, max_files):
    return table_stream(spark, path, name, file_glob, max_files)


def stream_category_hourly_counts(spark: SparkSession, path: str, store: str | None = None,
                                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (hour entered, category name): distinct charges and recording users; deleted ones count."""
    cats = read_table(spark, path, "charge_categories").select(F.col("id").alias("cate_fid"), "name")
    charges = _source(spark, path, "charges", file_glob, max_files_per_trigger).filter(F.col("add_time").isNotNull())
    agg = (
        charges.join(cats, "cate_fid", "inner")
        .select(_hour("add_time"), "name", _tagged(("c", F.col("charge_id")), ("u", F.col("user_id"))))
        .select("hour_start", "name", "e.kind", "e.v")
        .dropDuplicates(["hour_start", "name", "kind", "v"])
        .groupBy("hour_start", "name")
        .agg(_count("c", "charge_num"), _count("u", "charge_users"))
    )
    home = stream_home(spark, store, "stream_category_hourly_counts", path)
    return _run_aggregate(spark, agg, home, ["hour_start", "name"],
                          "hour_start long, name string, charge_num long, charge_users long")


def stream_channel_signups_hourly(spark: SparkSession, path: str, store: str | None = None,
                                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (sign-up hour, channel as stored): distinct new users."""
    users = _source(spark, path, "user_info", file_glob, max_files_per_trigger).filter(F.col("reg_time").isNotNull())
    agg = (
        users.select(_hour("reg_time"), "reg_from", "user_id")
        .dropDuplicates(["hour_start", "reg_from", "user_id"])
        .groupBy("hour_start", "reg_from")
        .agg(F.count(F.lit(1)).cast("long").alias("new_users"))
    )
    home = stream_home(spark, store, "stream_channel_signups_hourly", path)
    return _run_aggregate(spark, agg, home, ["hour_start", "reg_from"],
                          "hour_start long, reg_from string, new_users long")


def stream_circle_class_hourly(spark: SparkSession, path: str, store: str | None = None,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (creation hour, class as stored): circles created, distinct owners and live circles."""
    circles = _source(spark, path, "circles", file_glob, max_files_per_trigger).filter(F.col("create_time").isNotNull())
    agg = (
        circles.select(
            _hour("create_time"), "cate_class_id",
            _tagged(("c", F.col("account_id")), ("o", F.col("create_user_id")),
                    ("l", F.when(F.col("is_delete") == 0, F.col("account_id")))),
        )
        .select("hour_start", "cate_class_id", "e.kind", "e.v")
        .dropDuplicates(["hour_start", "cate_class_id", "kind", "v"])
        .groupBy("hour_start", "cate_class_id")
        .agg(_count("c", "circles_created"), _count("o", "owners"), _count("l", "live_circles"))
    )
    home = stream_home(spark, store, "stream_circle_class_hourly", path)
    return _run_aggregate(spark, agg, home, ["hour_start", "cate_class_id"],
                          "hour_start long, cate_class_id long, circles_created long, owners long, live_circles long")


def stream_hourly_active_users(spark: SparkSession, path: str, store: str | None = None,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per session hour: distinct active users, and distinct native-app users."""
    sessions = _source(spark, path, "app_sessions", file_glob, max_files_per_trigger).filter(
        F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    agg = (
        sessions.select(
            _hour("start_time"),
            _tagged(("a", F.col("user_id")), ("n", F.when(F.col("device_id") != "", F.col("user_id")))),
        )
        .select("hour_start", "e.kind", "e.v")
        .dropDuplicates(["hour_start", "kind", "v"])
        .groupBy("hour_start")
        .agg(_count("a", "active_users"), _count("n", "native_users"))
    )
    home = stream_home(spark, store, "stream_hourly_active_users", path)
    return _run_aggregate(spark, agg, home, ["hour_start"], "hour_start long, active_users long, native_users long")


def stream_first_native_session(spark: SparkSession, path: str, store: str | None = None,
                                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user with a native session: earliest native start and distinct native sessions."""
    sessions = _source(spark, path, "app_sessions", file_glob, max_files_per_trigger).filter(
        F.col("user_id").isNotNull() & (F.col("device_id") != ""))
    agg = (
        sessions.select("user_id", "session_id", "start_time")
        .dropDuplicates(["user_id", "session_id"])
        .groupBy("user_id")
        .agg(F.min("start_time").alias("first_native_time"),
             F.count(F.lit(1)).cast("long").alias("native_sessions"))
    )
    home = stream_home(spark, store, "stream_first_native_session", path)
    return _run_aggregate(spark, agg, home, ["user_id"],
                          "user_id long, first_native_time long, native_sessions long")


def _run_distinct(spark: SparkSession, rows: DataFrame, keys: list[str], home: str, name: str = "result") -> DataFrame:
    """Append the first row of every key to a table and return it."""
    _run_into(rows.dropDuplicates(keys).writeStream.outputMode("append"), f"{home}/{name}", f"{home}/_checkpoint_{name}")
    return read_slices(spark, f"{home}/{name}", rows.schema).select(rows.columns)


def stream_membership_upsert(spark: SparkSession, path: str, store: str | None = None,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the memberships feed into a table with one row per membership id."""
    home = stream_home(spark, store, "stream_membership_upsert", path)
    rows = _source(spark, path, "memberships", file_glob, max_files_per_trigger)
    return _run_distinct(spark, rows, ["id"], home)


def stream_charge_upsert(spark: SparkSession, path: str, store: str | None = None,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the charges feed, replays included, into a ledger with one row per charge id."""
    home = stream_home(spark, store, "stream_charge_upsert", path)
    rows = _source(spark, path, "charges", file_glob, max_files_per_trigger)
    return _run_distinct(spark, rows, ["charge_id"], home)


def stream_new_member_conversion(spark: SparkSession, path: str, store: str | None = None,
                                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (sign-up hour, non-empty channel): distinct sign-ups and those with a native session so far."""
    home = stream_home(spark, store, "stream_new_member_conversion", path)
    signups = _source(spark, path, "user_info", file_glob, max_files_per_trigger).filter(
        F.col("reg_time").isNotNull() & (F.col("reg_from") != "")).select(_hour("reg_time"), "reg_from", "user_id")
    natives = _source(spark, path, "app_sessions", file_glob, max_files_per_trigger).filter(
        F.col("user_id").isNotNull() & (F.col("device_id") != "")).select(F.col("user_id").alias("native_id"))
    signed_up = _run_distinct(spark, signups, signups.columns, home, "signups")
    native = _run_distinct(spark, natives, natives.columns, home, "natives")
    return (
        signed_up.join(native, F.col("user_id") == F.col("native_id"), "left")
        .groupBy("hour_start", "reg_from")
        .agg(F.count(F.lit(1)).cast("long").alias("registered"), F.count("native_id").cast("long").alias("converted"))
    )
