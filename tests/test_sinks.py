"""Test that sink tables stay consistent and readable after successful, failed or retried writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronmart.sinks.keyed import DELETED, KeyedTable
from patronmart.sinks.scratch import checkpoint, get_checkpoint_root, written
from patronmart.sinks.snapshot import SnapshotTable, read_snapshot_tables


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def failing_rows(spark):
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("lost the source")
    )
    return spark.range(100, numPartitions=4).select(failing_col.alias("id"))


def with_note(df, note: str):
    return df.withColumn("note", F.lit(note))


def test_failed_write_preserves_snapshot_until_next_publish(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="lost the source"):
        table.publish(failing_rows(spark))
    assert ids(table.read()) == [0, 1]
    assert table.superseded() == []

    table.publish(spark.range(5, 6))
    assert ids(table.read()) == [5]
    assert [path.name for path in sorted(tmp_path.iterdir())][0] == "v00000000-1-full"
    assert len(list(tmp_path.iterdir())) == 2


def test_versions_expire_unless_written_by_previous_run(spark, tmp_path):
    previous_run_path = f"{tmp_path}/v00000000-1-full"
    spark.range(1).write.parquet(previous_run_path)
    table = SnapshotTable(spark, str(tmp_path), grace=0)
    for row_count in (2, 3, 4):
        table.publish(spark.range(row_count))
    assert sorted(map(str, tmp_path.iterdir())) == [
        previous_run_path,
        table.current().path,
    ]
    assert table.superseded() == [previous_run_path]


def test_previous_snapshot_stays_readable_after_publish(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    previous_df = table.publish(spark.range(2))
    table.publish(spark.range(0))
    assert (ids(previous_df), ids(table.read())) == ([0, 1], [])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        SnapshotTable(spark, f"{tmp_path}/absent").read()


def test_read_snapshot_tables_uses_current_version_of_each_partition(spark, tmp_path):
    for partition, start_id in [("a", 0), ("b", 1), ("a", 2)]:
        SnapshotTable(spark, f"{tmp_path}/{partition}").publish(
            spark.range(start_id, start_id + 1)
        )
    assert ids(read_snapshot_tables(spark, str(tmp_path))) == [1, 2]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, note string", compact_after
    )
    assert table.read().isEmpty()
    table.seed(with_note(spark.range(4), "seed"))
    table.seed(with_note(spark.range(9), "ignored"))
    table.upsert(
        with_note(spark.range(2, 6), "one").withColumn(DELETED, F.col("id") <= 3), 1
    )
    table.upsert(with_note(spark.range(3, 5), "two"), 2)
    table.upsert(with_note(spark.range(1), "three"), 3)
    assert dict(table.read().collect()) == {
        0: "three",
        1: "seed",
        3: "two",
        4: "two",
        5: "one",
    }
    assert dict(table.read(before=2, only=spark.range(1, 5)).collect()) == {
        1: "seed",
        4: "one",
    }
    table.compact()
    assert dict(table.read().collect()) == {
        0: "three",
        1: "seed",
        3: "two",
        4: "two",
        5: "one",
    }
    assert len(list(tmp_path.iterdir())) == (1 if compact_after == 2 else 4)


def test_small_batches_prune_files_and_compact_without_full_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, note string", 3, rows_per_part=50
    )
    table.seed(with_note(spark.range(1000), "seed"))
    base_version = table.current()
    for batch_id in range(1, 11):
        updates_df = with_note(
            spark.range(batch_id, batch_id + 1, numPartitions=1), "new"
        )
        table.upsert(updates_df.withColumn(DELETED, F.col("id") == 2), batch_id)
        table.compact()
        assert len(list(tmp_path.iterdir())) <= 3 and base_version in table.versions()
    assert table.read().count() == 999

    # Corrupt the files that contain none of the requested keys to verify that the read skips them.
    file_paths_df = (
        spark.read.parquet(base_version.path)
        .filter("id <= 2")
        .select("_metadata.file_path")
    )
    required_files = {
        Path(row.file_path.removeprefix("file:")) for row in file_paths_df.collect()
    }
    skipped_files = set(Path(base_version.path).rglob("*.parquet")) - required_files
    for path in skipped_files:
        path.write_bytes(b"unreadable")
    assert dict(table.read(only=spark.range(3)).collect()) == {0: "seed", 1: "new"}
    assert len(skipped_files) >= 17


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, note string")
    table.seed(with_note(spark.range(2), "seed"))
    with pytest.raises(Exception, match="lost the source"):
        table.upsert(with_note(failing_rows(spark), "broken"), 1)
    assert dict(table.read().collect()) == {0: "seed", 1: "seed"}
    for _ in range(2):
        table.upsert(with_note(spark.range(1, 3), "new"), 1)
    assert sorted(table.read().collect()) == [(0, "seed"), (1, "new"), (2, "new")]


def test_key_matching_is_null_safe(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, note string")
    null_key_df = spark.range(1).select(F.lit(None).cast("long").alias("id"))
    table.seed(with_note(null_key_df, "old"))
    table.upsert(with_note(null_key_df, "new"), 1)
    assert (
        table.read().collect()
        == table.read(only=null_key_df).collect()
        == [(None, "new")]
    )


def test_range_partitioning_preserves_null_and_unsorted_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, note string", 1, rows_per_part=4
    )
    keys_df = spark.range(21, numPartitions=1).selectExpr(
        "nullif(id * 8 % 21, 13) AS id"
    )
    table.seed(with_note(keys_df, "old"))
    assert table.read(only=spark.range(50, 60)).isEmpty()
    lookup_keys_df = keys_df.filter("id IS NULL OR id = 7")
    assert dict(table.read(only=lookup_keys_df).collect()) == {None: "old", 7: "old"}
    table.upsert(with_note(spark.range(10), "new"), 1)
    table.compact()
    assert dict(table.read(only=lookup_keys_df).collect()) == {None: "old", 7: "new"}


def test_hash_partitioned_version_stays_readable(spark, tmp_path):
    df = with_note(spark.range(4), "old").withColumn("key_part", F.col("id") % 2)
    df.write.parquet(f"{tmp_path}/v00000000-1-full2", partitionBy="key_part")
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, note string")
    assert ids(table.read()) == [0, 1, 2, 3]
    assert table.read(only=spark.range(1)).collect() == [(0, "old")]


def test_checkpoints_use_configured_directory(spark):
    checkpoint_root = spark.conf.get("spark.checkpoint.dir")
    assert ids(checkpoint(spark.range(2))) == [0, 1]
    assert checkpoint_root in spark.sparkContext.getCheckpointDir()
    assert all(checkpoint_root in path for path in written(spark.range(2)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
