"""Tests that shards match the published jump consistent hash and slots are contiguous."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronmart.llm.reports import shard_report
from patronmart.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpora import normalize_rows


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long").coalesce(1)
    actual = keys_df.select("key", jump_hash(F.col("key"), shards)).collect()
    assert dict(actual) == {key: jump_consistent_hash(key, shards) for key in keys}


def test_report_includes_sizes_checksums_and_old_and_new_shards(
    spark, sample, sample_texts
):
    rows = shard_report(spark, sample).collect()
    assert_contiguous_slots(rows)
    expected = [
        (
            doc_id,
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "key",
            jump_consistent_hash(doc_id, 24),
            jump_consistent_hash(doc_id, 25),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert normalize_rows(
        (*row[:5], row.grown_shard) for row in rows
    ) == normalize_rows(expected)


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = rows_to_move(spark.range(30_000).toDF("doc_id"), 24, 30).collect()
    assert {row.grown_shard for row in moved_rows} == set(range(24, 30))
    assert len(moved_rows) == pytest.approx(6000, rel=0.05)


def test_slots_are_independent_of_partitioning_with_hot_key(spark, configure):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "concat('s', id % 3 * id) AS source"
    )
    baseline = assign_shards(skewed_df, 5, key="source").collect()
    configure({"spark.sql.shuffle.partitions": "37"})
    assert sorted(
        assign_shards(skewed_df.repartition(3), 5, key="source").collect()
    ) == sorted(baseline)
    assert len({row.shard for row in baseline if row.source == "s0"}) == 1
    assert_contiguous_slots(baseline)


def test_write_shards_preserves_edge_case_rows(spark, odd, nothing, tmp_path):
    write_shards(odd.withColumn("slot", F.lit("stale")), f"{tmp_path}/shards", 3)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert normalize_rows(stored_df.select(odd.columns).collect()) == normalize_rows(
        odd.collect()
    )
    assert all(
        row.shard == jump_consistent_hash(row.doc_id or 0, 3)
        for row in stored_df.collect()
    )
    assert_contiguous_slots(stored_df.collect())
    assert assign_shards(nothing, 3).isEmpty()
