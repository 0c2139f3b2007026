"""Alerts for circle owners: sudden bursts of charges, and circles that fell silent.

A charge may arrive days late, and then an alert moves, appears or goes.  Each
batch therefore stores its new entries, works out anew the alerts of the circles
that they belong to, and stores these as the circles' latest.  Slices are named
after their batch, so a batch that is repeated after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.windows import HOUR
from ..operators.intervals import latest_before
from ..session import materialize
from .feeds import BATCH, read_slices, run_available, stream_home, table_stream, write_slice

ENTRIES = "account_id long, add_time long, entries long"
ALERTS = "account_id long, kind string, raised_at long, entries long"


def recent_entries(times: DataFrame) -> DataFrame:
    """Add ``recent``: a circle's ``entries`` in the hour up to each ``add_time``.

    Rows are also copied to the hour after theirs, so each hour of a circle is
    worked out on its own.
    """
    own = F.floor(F.col("add_time") / HOUR)
    hour = Window.partitionBy("account_id", "hour").orderBy("add_time").rangeBetween(1 - HOUR, 0)
    copied = times.select("*", F.explode(F.array(own, own + 1)).alias("hour"))
    return copied.withColumn("recent", F.sum("entries").over(hour)).filter(F.col("hour") == own).drop("hour")


def circle_alerts(entries: DataFrame, burst_count: int = 10, silence_seconds: int = 86_400) -> DataFrame:
    """Alerts (account_id, kind, raised_at, entries) over all ``entries(account_id, add_time, entries)``.

    A burst is raised when the entries of an hour reach ``burst_count`` and had
    not at the circle's time before; a silence ``silence_seconds`` after an entry
    that none follows until then, also if that time is still to come.
    """
    times = materialize(recent_entries(entries.groupBy("account_id", "add_time").agg(F.sum("entries").alias("entries"))))
    known = times.select("account_id", F.col("add_time").alias("time"), F.struct("add_time", "recent").alias("last"))
    asked = times.select("account_id", (F.col("add_time") - 1).alias("time"), F.struct("add_time", "recent").alias("now"))
    steps = latest_before(known.unionByName(asked, allowMissingColumns=True), "account_id", "time", ["last"]).filter("now IS NOT NULL")
    quiet = F.col("now.add_time") - F.col("last.add_time") > silence_seconds
    burst = (F.col("now.recent") >= burst_count) & (F.coalesce("last.recent", F.lit(0)) < burst_count)

    def alert(kind: str, since: str, later: int):
        return F.struct(F.lit(kind).alias("kind"), (F.col(f"{since}.add_time") + later).alias("raised_at"), F.col(f"{since}.recent").alias("entries"))

    found = steps.select("account_id", F.explode(F.array_compact(F.array(
        F.when(burst, alert("burst", "now", 0)), F.when(quiet, alert("silence", "last", silence_seconds))))).alias("alert"))
    ends = times.groupBy("account_id").agg(F.max(F.struct("add_time", "recent")).alias("now")).select(
        "account_id", alert("silence", "now", silence_seconds).alias("alert"))
    return found.unionByName(ends).select("account_id", "alert.*")


def stream_circle_alerts(spark: SparkSession, path: str, store: str | None = None, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, burst_count: int = 10, silence_seconds: int = 86_400) -> DataFrame:
    """Every circle's bursts of charges and silences so far; live charges with a circle and an entry time count once."""
    home = stream_home(spark, store, f"stream_circle_alerts-{burst_count}-{silence_seconds}", path)
    rows = table_stream(spark, path, "charges", file_glob, max_files_per_trigger).filter(
        "is_delete = 0 AND account_id IS NOT NULL AND add_time IS NOT NULL").select("charge_id", "account_id", "add_time")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("account_id", "add_time").agg(F.count(F.lit(1)).alias("entries"))
        write_slice(new, f"{home}/entries", batch_id)
        entries = read_slices(batch.sparkSession, f"{home}/entries", ENTRIES)
        changed = materialize(entries.filter(F.col(BATCH) == batch_id).select("account_id").distinct())
        theirs = entries.filter(F.col(BATCH) <= batch_id).join(changed, "account_id", "left_semi")
        write_slice(circle_alerts(theirs, burst_count, silence_seconds), f"{home}/alerts", batch_id)

    run_available(rows.dropDuplicates(["charge_id"]).writeStream.outputMode("append").foreachBatch(update), f"{home}/_checkpoint")
    newest = read_slices(spark, f"{home}/entries", ENTRIES).agg(F.max("add_time")).first()[0]
    alerts = read_slices(spark, f"{home}/alerts", ALERTS)
    # Every circle has an alert in each batch that changed it: that of the silence after its last entry.
    latest = materialize(alerts.groupBy("account_id").agg(F.max(BATCH).alias(BATCH)))
    return alerts.join(latest, ["account_id", BATCH]).filter(F.col("raised_at") <= F.lit(newest)).select(
        "account_id", "kind", "raised_at", "entries")
