"""Result tables: snapshots that a run replaces, and history tables kept in slices.

A snapshot has two folders.  New rows are written to the one not in use, and
the table moves there once they are complete, so a failed write leaves the last
snapshot readable.  A history write replaces only the slices (for example run
times) present in the new rows, so re-running an hour never duplicates it and
never touches other hours.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``: the same whatever folder the session was started in."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


class TableStore:
    """Named Parquet tables under one root folder.

    Without a ``root`` they lie in the warehouse folder, and each snapshot is
    also a table of the session's catalog: ``spark.table(name)`` reads it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.named = root is None
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _completed(self, folder: str) -> int:
        """When the last write to a folder was completed; 0 if none was."""
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        files = marker.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files.getFileStatus(marker).getModificationTime() if files.exists(marker) else 0

    def _folders(self, name: str) -> list[str]:
        """Both folders of a snapshot, the one in use first."""
        return sorted((f"{self.path(name)}/{side}" for side in "ab"), key=self._completed, reverse=True)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        folder = self._folders(name)[1]
        df.write.mode("overwrite").parquet(folder)
        if self.named:
            self._register(name, folder)
        return self.spark.read.parquet(folder)

    def _register(self, name: str, folder: str) -> None:
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"the catalog has another table named {name}")
            self.spark.sql(f"DROP TABLE `{name}`")  # an external table: its files stay
        self.spark.catalog.createTable(name, path=folder, source="parquet")

    def read(self, name: str) -> DataFrame:
        """The last complete snapshot of ``name``."""
        return self.spark.read.parquet(self._folders(name)[0])

    def write_slices(self, df: DataFrame, name: str, slice_col: str, replace_all: bool = False) -> None:
        """Replace the slices of history table ``name`` present in ``df``; keep all other slices unless ``replace_all``."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy(slice_col)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to history table ``name``."""
        df.write.mode("append").parquet(self.path(name))

    def read_history(self, name: str) -> DataFrame | None:
        """All slices of history table ``name``, or None before its first write."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
