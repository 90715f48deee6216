"""Streaming sources for incoming files and replayed tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.sinks.scratch import written
from patronmart.sinks.versions import VersionedFolder
from patronmart.sources.schemas import SCHEMAS

REPLAY_BATCHES = 3


class HistoryChanged(Exception):
    """Raised when data that a stream has already processed has changed."""


def file_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `folder` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


class LandingZone(VersionedFolder):
    """Stages each row of a stored table once so that a file stream can read it."""

    def land(self, df: DataFrame, partial: bool = False) -> None:
        """Write the rows of `df` that have not been landed yet, preserving duplicates.

        Unless `partial` is set, raise HistoryChanged if `df` lacks any previously landed row.
        """
        if paths := [version.path for version in self.versions()]:
            landed_df = self.spark.read.schema(df.schema).parquet(*paths)
            if not partial and not landed_df.exceptAll(df).isEmpty():
                raise HistoryChanged(f"rows landed in {self.path} have changed or gone")
            df = written(df.exceptAll(landed_df))
        if (row_count := df.count()) or not paths:
            # A file stream reads whole files, so cap their size to allow multiple micro-batches.
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / REPLAY_BATCHES)
            )
            self._write(writer, self.next_number(), "delivery")

    def stream(self, table: str) -> DataFrame:
        """Stream all committed deliveries, the latest in about `REPLAY_BATCHES` micro-batches."""
        files = (
            self.spark.read.schema(SCHEMAS[table])
            .parquet(self.current().path)
            .inputFiles()
        )
        files_per_batch = math.ceil(len(files) / REPLAY_BATCHES)
        df = file_stream(self.spark, table, f"{self.path}/v*", files_per_batch)
        if failed_folders := [path.rpartition("/")[2] for path in self.superseded()]:
            df = df.filter(
                ~F.element_at(F.split("_metadata.file_path", "/"), -2).isin(
                    failed_folders
                )
            )
        return df

    def superseded(self) -> list[str]:
        committed = set(self.versions())
        return [
            version.path for version in self._attempts() if version not in committed
        ]
