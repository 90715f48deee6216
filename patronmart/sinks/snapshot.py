"""Snapshot tables that are fully replaced on each write."""

from pyspark.sql import DataFrame, SparkSession

from patronmart.sinks.files import write_marker_file, list_folder, marks
from patronmart.sinks.scratch import written
from patronmart.sinks.versions import VersionedFolder


class SnapshotTable(VersionedFolder):
    """A table backed by its latest committed version.

    The previous `grace` versions are retained so that in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, path: str, grace: int = 1):
        super().__init__(spark, path)
        self.grace = grace

    def publish(self, df: DataFrame, label: str = "full") -> DataFrame:
        """Write `df` as a new snapshot, update the table's views, and return the stored data."""
        path = self._write(df.write, self.next_number(), label)
        for view in marks(self.spark, self.path, "view"):
            self._point(view, path)
        self._expire()
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self.spark.read.parquet(current.path)

    def expose(self, view: str) -> None:
        """Register a catalog view that tracks the latest snapshot, whichever job publishes it."""
        if current := self.current():
            self._point(view, current.path)
        write_marker_file(self.spark, self.path, "view", view)

    def superseded(self) -> list[str]:
        retained = list(self.versions())[: self.grace + 1]
        return [
            v.path
            for v in self._attempts()
            if retained and v < retained[0] and v not in retained
        ]

    def _point(self, view: str, path: str) -> None:
        parts = [_quote_identifier(part) for part in view.split(".")]
        if database := ".".join(parts[:-1]):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        relation = f"parquet.{_quote_identifier(path)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {'.'.join(parts)} AS SELECT * FROM {relation}"
        )


def read_snapshot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read all snapshot tables in `folder` (e.g. one per day or delivery) into one DataFrame."""
    tables = [
        SnapshotTable(spark, f"{folder}/{name}") for name in list_folder(spark, folder)
    ]
    paths = [current.path for table in tables if (current := table.current())]
    if not paths:
        raise FileNotFoundError(f"no table has been published inside {folder}")
    return spark.read.parquet(*paths)


def export_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with unversioned Parquet for tools that scan it directly.

    The data is materialized first, so a failed computation leaves the previous export intact.
    """
    materialized_df = written(df)
    materialized_df.write.parquet(folder, mode="overwrite")
    return materialized_df


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
