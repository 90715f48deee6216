"""Merge-on-read tables that support incremental upserts and deletes."""

import functools
import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from patronmart.operators.joins import skew_safe_join, bloom_filtered_join
from patronmart.operators.ranking import first_per_key
from patronmart.sinks.files import exists
from patronmart.sinks.versions import Version, VersionedFolder

DELETED = "_deleted"
_RANGES = "_key_ranges"
# Maximum number of min/max ranges that lookup keys are aggregated into for file pruning.
_SPANS = 1024
# Version types: full snapshot, one batch's delta, or all deltas since the last snapshot compacted.
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"


class KeyedTable(VersionedFolder):
    """A table with one row per key, read by merging the latest full snapshot with later deltas.

    A batch that reads `before` its own version number and writes to that number is idempotent:
    a retry sees the same input and replaces the first attempt's rows. Snapshots are written in
    files of at most `rows_per_part` rows. Larger snapshots store per-file min/max statistics for
    the first key, which prune files best when the rows are clustered by that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: StructType | str,
        compact_after: int = 8,
        rows_per_part: int = 2_000_000,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self.rows_per_part = rows_per_part

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists.

        The rows are written without a shuffle or sort.
        """
        if self.current() is None:
            self._write_full(df.to(self.schema), 0)

    def upsert(self, df: DataFrame, version_number: int) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the rows as written.

        Rows whose DELETED column is true are tombstones that delete their key.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        path = self._write(df.to(self._change_schema).write, version_number, _CHANGES)
        return self.spark.read.schema(self.schema).parquet(path)

    def compact(self, before: int | None = None) -> None:
        """Compact the versions, or those `before` a number, once there are over `compact_after`.

        Deltas are merged into one version. The snapshot is only rewritten when they reach a
        quarter of its row count, so the amortized cost scales with change volume, not table size.
        """
        layers = self._layers(before)
        if len(layers) <= self.compact_after:
            return
        snapshot = (
            self._read_full(layers.pop()) if _is_full_snapshot(layers[-1]) else None
        )
        changes = self._read_changes(layers)
        snapshot_count = 0 if snapshot is None else snapshot.count()
        change_count = changes.count()
        if 4 * change_count >= snapshot_count:
            df = self.read(before)
            num_partitions = math.ceil(
                (snapshot_count + change_count) / self.rows_per_part
            )
            if num_partitions > 1:
                df = df.repartitionByRange(num_partitions, *self.keys)
            self._write_full(df, layers[0].number)
        else:
            latest_changes = first_per_key(changes, self.keys, ["_age"]).drop("_age")
            self._write(latest_changes.write, layers[0].number, _FOLDED)
        self._expire()

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a version or for the keys in `only`.

        Only the deltas are deduplicated by recency. The snapshot is anti-joined on their keys,
        and files that cannot contain a requested key are pruned. Snapshot rows are Bloom-filtered
        before any join, so shuffle size scales with change volume, not table size.
        """
        layers = self._layers(before)
        if not layers:
            return self.spark.createDataFrame([], self.schema).limit(0)
        snapshot = (
            self._read_full(layers.pop(), only)
            if _is_full_snapshot(layers[-1])
            else None
        )
        if not layers:
            return snapshot

        changes = self._read_changes(layers)
        if only is not None:
            changes = skew_safe_join(
                changes, only.distinct(), only.columns, null_safe=True
            )
        latest_changes = (
            first_per_key(changes, self.keys, ["_age"]) if len(layers) > 1 else changes
        )
        upserts = latest_changes.filter(~F.col(DELETED)).select(self.schema.names)
        if snapshot is None:
            return upserts
        changed_keys = changes.select(self.keys)
        unchanged = bloom_filtered_join(
            snapshot, changed_keys, self.keys, "left_anti", null_safe=True
        )
        return upserts.unionByName(unchanged)

    def superseded(self) -> list[str]:
        active = self._layers()
        return [
            v.path
            for v in self._attempts()
            if active and v < active[0] and v not in active
        ]

    @property
    def _change_schema(self) -> StructType:
        return StructType([*self.schema, StructField(DELETED, BooleanType())])

    def _layers(self, before: int | None = None) -> list[Version]:
        """Return the versions to merge on read, from the newest back to the latest snapshot."""
        layers = []
        for version in self.versions():
            if before is not None and version.number >= before:
                continue
            if _is_full_snapshot(version):
                return [*layers, version]
            if not layers or layers[-1].label != _FOLDED:
                layers.append(version)
        return layers

    def _write_full(self, df: DataFrame, version_number: int) -> None:
        writer = df.write.option("maxRecordsPerFile", self.rows_per_part)
        path = self._write(writer, version_number, _FULL)
        snapshot = self.spark.read.schema(self.schema).parquet(path)
        if snapshot.count() > self.rows_per_part:
            rows_by_file = snapshot.groupBy(F.col("_metadata.file_name").alias("file"))
            # Use ORC so tools that scan for Parquet files do not read the statistics as data.
            self._key_ranges(rows_by_file).write.orc(f"{path}/{_RANGES}/files")

    def _key_ranges(self, groups: GroupedData) -> DataFrame:
        """Return the first key's `low` and `high` per group, as structs so null compares lowest."""
        key_stats = groups.agg(
            F.min(self.keys[0]).alias("low"),
            F.max(self.keys[0]).alias("high"),
            F.bool_and(F.isnotnull(self.keys[0])).alias("filled"),
        )
        low = F.when(F.col("filled"), F.col("low"))
        high = F.col("high")
        bounds = {
            "low": F.struct(low.alias("key")),
            "high": F.struct(high.alias("key")),
        }
        return key_stats.withColumns(bounds).drop("filled")

    def _read_full(self, version: Version, only: DataFrame | None = None) -> DataFrame:
        paths = [version.path] if only is None else self._files_for(version, only)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )
        if only is None:
            return df
        return bloom_filtered_join(df, only.distinct(), only.columns, null_safe=True)

    def _files_for(self, version: Version, only: DataFrame) -> list[str]:
        """Return files that may contain a requested key, or the folder if no statistics apply."""
        stats_path = f"{version.path}/{_RANGES}/files"
        key = self.keys[0]
        if key not in only.columns or not exists(self.spark, f"{stats_path}/_SUCCESS"):
            return [version.path]
        file_ranges = self.spark.read.orc(stats_path)
        lookup_ranges = self._key_ranges(
            only.groupBy(F.pmod(F.xxhash64(key), F.lit(_SPANS)))
        )
        overlap = (file_ranges.low <= lookup_ranges.high) & (
            lookup_ranges.low <= file_ranges.high
        )
        matching_files = (
            file_ranges.join(F.broadcast(lookup_ranges), overlap, "left_semi")
            .select("file")
            .collect()
        )
        return [f"{version.path}/{row.file}" for row in matching_files]

    def _read_changes(self, layers: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(self._change_schema)
        deltas = [
            reader.parquet(v.path).withColumn("_age", F.lit(n))
            for n, v in enumerate(layers)
        ]
        return functools.reduce(DataFrame.union, deltas)


def _is_full_snapshot(version: Version) -> bool:
    return version.label.startswith(_FULL)
