"""Spark session settings for the growth jobs.

The jobs are plain DataFrame plans; the settings below only let Spark adapt
them at run time: adaptive execution re-plans joins from real sizes, splits
skewed join partitions and coalesces small shuffle partitions.  The web UI is
off because batch runs do not need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "ledgerpulse", **conf: str) -> SparkSession:
    """Create or reuse a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's checkpoint folder; where none is set, one under the warehouse folder.

    The folder must be one that every executor reaches: a warehouse on a local
    disk will do only while Spark runs on one machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = checkpoint_dir(spark)
        if not folder:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            if not context.master.startswith("local") and warehouse.removeprefix("file:").startswith("/"):
                raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder that every executor can reach")
            folder = f"{warehouse}/_checkpoints"
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it from there.

    Later stages then survive lost executors without repeating the work, and a
    join against the stored rows can split its skewed partitions.
    """
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_round(df: DataFrame) -> DataFrame:
    """Store ``df`` for the next round of a loop, without the size that Spark estimated for it.

    The estimate for a join is the product of its sides.  Stored tables keep
    theirs, so in a loop of joins its digits multiply with every round until
    they fill the memory of the driver.
    """
    spark, stored = df.sparkSession, materialize(df)._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(stored.toJavaRDD(), stored.schema()), spark)
