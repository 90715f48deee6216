"""An incremental index of line hashes, stored as LSM-style levels of sorted runs."""

import functools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.sinks.files import exists, list_folder, remove_own_folder

HASH_COLUMNS = ["hash_a", "hash_b"]
_RUN_SCHEMA = "hash_a long, hash_b long, n_docs long, owner long"
_RUN_NAME_PATTERN = re.compile(
    r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-min(\d+)-\w+"
)


class Run(NamedTuple):
    """Metadata for a sorted run covering batches `first` through `last`."""

    level: int
    first: int
    last: int
    buckets: int
    min_docs: int
    path: str


class LineIndex:
    """Tracks whether each line hash occurs in at least `min_docs` documents, and their largest id.

    Each run is a Parquet table bucketed and sorted by hash, so merges do not shuffle its rows.
    A new batch becomes a level 0 run, and `fanout` runs at one level are compacted into one at
    the next, keeping the run count logarithmic. Runs are visible only once committed, so the
    index is crash-safe. Only one job may write to a `folder` at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 5, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folder
        self.min_docs = min_docs
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._own: set[str] = set()
        for run in self.runs():
            if run.min_docs != min_docs:
                raise ValueError(
                    f"the index at {folder} was built with min_docs={run.min_docs}"
                )
            self.buckets = run.buckets

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        matches = filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, list_folder(self.spark, self.folder))
        )
        all_runs = [
            Run(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.first <= active_runs[-1].last
            if not is_superseded and exists(self.spark, f"{run.path}/_SUCCESS"):
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the hashed lines of new documents if `batch_id` is later than all indexed batches.

        A sort-merge anti join against each run drops lines that cannot change the result: those
        already common and owned by an equal or larger id. The rest are written as a new run.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            line_doc_pairs = lines.select(
                *HASH_COLUMNS, F.col("doc_id").alias("owner")
            ).distinct()
            entries = _aggregate_entries(line_doc_pairs.withColumn("n_docs", F.lit(1)))
            entries = entries.repartition(self.buckets, *HASH_COLUMNS)
            for run in runs:
                common_entries = self._read(run).filter(
                    F.col("n_docs") >= self.min_docs
                )
                hash_conditions = [
                    entries[name] == common_entries[name] for name in HASH_COLUMNS
                ]
                join_conditions = [
                    *hash_conditions,
                    common_entries.owner >= entries.owner,
                ]
                entries = entries.join(
                    common_entries.hint("merge"), join_conditions, "left_anti"
                )
            self._write(entries, 0, batch_id, batch_id)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hash and `owner` of each line found in at least `min_docs` documents."""
        merged = self._merged(self.runs())
        return merged.filter(F.col("n_docs") >= self.min_docs).drop("n_docs")

    def _compact(self) -> None:
        """Compact full levels. Superseded runs are deleted only if this instance wrote them."""
        while len(latest_runs := self.runs()[-self.fanout :]) == self.fanout:
            if latest_runs[0].level != latest_runs[-1].level:
                break
            self._write(
                self._merged(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )
            for path in self._own.intersection(run.path for run in latest_runs):
                remove_own_folder(self.spark, path)

    def _merged(self, runs: list[Run]) -> DataFrame:
        tables = [self._read(run) for run in runs] or [
            self.spark.createDataFrame([], _RUN_SCHEMA)
        ]
        return _aggregate_entries(functools.reduce(DataFrame.union, tables))

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        run_name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self.buckets}-min{self.min_docs}"
        path = f"{self.folder}/{run_name}-{uuid.uuid4().hex}"
        writer = entries.repartition(self.buckets, *HASH_COLUMNS).write.option(
            "path", path
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with self._table_name() as table:
            writer.bucketBy(self.buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            ).saveAsTable(table, "parquet")
        self._own.add(path)

    def _read(self, run: Run) -> DataFrame:
        bucket_columns = ", ".join(HASH_COLUMNS)
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_columns}) "
                f"SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table keeps
        its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    aggregations = F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
    return entries.groupBy(*HASH_COLUMNS).agg(*aggregations)
