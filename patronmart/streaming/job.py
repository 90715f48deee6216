"""Shared storage layout, micro-batch handling and catch-up logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.files import write_marker_file, marks
from patronmart.sinks.keyed import KeyedTable
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import ShopTables, Source, open_tables
from patronmart.streaming.feeds import HistoryChanged, LandingZone, run_until_caught_up


class StreamJob(ABC):
    """Base class for streaming jobs that maintain `table` under `<target>/<NAME>`."""

    NAME: str
    table: KeyedTable

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.root = spark, f"{target}/{self.NAME}"
        self.generation = max(
            map(int, marks(spark, self.root, "generation")), default=0
        )
        self.folder = f"{self.root}/generation{self.generation}"

    @classmethod
    def catch_up(
        cls, spark: SparkSession, source: Source, target: str | None, *job_args
    ) -> DataFrame:
        """Stream unprocessed source rows into `target` and return the stored result.

        The result always matches a full recompute. If previously processed rows or the master rows
        they were joined to have changed, all data is reprocessed into a new generation.
        """
        tables = open_tables(spark, source)
        target = target or new_scratch_folder(spark)
        job = cls(spark, target)
        try:
            writer = job.replaying(tables, *job_args)
        except HistoryChanged:
            write_marker_file(spark, job.root, "generation", str(job.generation + 1))
            job = cls(spark, target)
            writer = job.replaying(tables, *job_args)
        run_until_caught_up(writer)
        return job.read()

    @abstractmethod
    def replaying(self, tables: ShopTables, *job_args) -> DataStreamWriter:
        """Build a writer that replays the stored source tables through this job."""

    def read(self) -> DataFrame:
        return self.table.read()

    def _hold_date(self, as_of: date) -> None:
        """Pin the target to one as-of date, since rows outside that date's scope are discarded."""
        for pinned_date in marks(self.spark, self.root, "as_of"):
            if pinned_date != str(as_of):
                raise ValueError(
                    f"{self.root} is kept as of {pinned_date}; {as_of} needs another target"
                )
        write_marker_file(self.spark, self.root, "as_of", str(as_of))

    def _replay(self, table: str, df: DataFrame, partial: bool = False) -> DataFrame:
        landing_zone = LandingZone(self.spark, f"{self.folder}/inbox/{table}")
        landing_zone.land(df, partial)
        return landing_zone.stream(table)

    def _follow_master(self, name: str, master_df: DataFrame) -> DataFrame:
        """Snapshot a master table, keyed by its first column.

        Raise HistoryChanged if a changed key matches any order line that has already landed.
        """
        snapshot = SnapshotTable(self.spark, f"{self.folder}/masters/{name}")
        landing_zone = LandingZone(self.spark, f"{self.folder}/inbox/order_lines")
        if snapshot.current() and (
            paths := [version.path for version in landing_zone.versions()]
        ):
            previous_df = snapshot.read()
            join_key = master_df.columns[0]
            changed_keys = (
                previous_df.exceptAll(master_df)
                .union(master_df.exceptAll(previous_df))
                .select(join_key)
                .distinct()
            )
            if not skew_safe_join(
                self.spark.read.parquet(*paths), changed_keys, join_key, "left_semi"
            ).isEmpty():
                raise HistoryChanged(
                    f"{name} has changed for lines that were already counted"
                )
        return snapshot.publish(master_df)

    def _batch_writer(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        *extra_tables: KeyedTable,
    ) -> DataStreamWriter:
        """Build a writer that calls `apply_batch` with each micro-batch and its 1-based version.

        On restart, Spark retries the uncommitted batch with the same rows and version. Only earlier
        versions are final, so only those are compacted in `table` and `extra_tables`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            apply_batch(batch_df, batch_id + 1)
            for table in (self.table, *extra_tables):
                table.compact(before=batch_id + 1)

        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.outputMode("update").foreachBatch(process_batch)
