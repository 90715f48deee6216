"""Test the generic operators against brute-force results, using input with many partitions."""

import itertools
import random
import statistics
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from patronmart.operators import components, itemsets, joins
from patronmart.operators.components import connected_components
from patronmart.operators.intervals import (
    build_calendar,
    sum_active_weights_by_day,
    merge_intervals,
)
from patronmart.operators.joins import skew_safe_join, bloom_filtered_join
from patronmart.operators.ranking import (
    median_of,
    rank_distinct_values,
    with_exclusive_running_sum,
)
from tests.comparison import assert_same_rows
from tests.shops import day

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, how):
    left_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('a', 2), ('b', 3), (NULL, 4) AS t(key, x)"
    )
    right_df = spark.sql(
        "SELECT * FROM VALUES ('a', 5), ('a', 6), ('c', 7), (NULL, 8) AS t(key, y)"
    )
    expected = left_df.join(right_df, "key", how).collect()
    assert_same_rows(
        skew_safe_join(left_df, right_df, "key", how, scatter_by=["x"]).collect(),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_bloom_filtered_join_is_exact_with_saturated_filter(
    spark, monkeypatch, how, null_safe
):
    monkeypatch.setattr(joins, "_WORD_NUMBER_BITS", 1)
    left_df = spark.range(400).selectExpr("nullif(id % 200, 0) AS key", "id AS x")
    right_df = spark.range(80).selectExpr("nullif(id % 60 * 5, 0) AS key", "id AS y")
    expected = skew_safe_join(left_df, right_df, "key", how, null_safe).collect()
    assert_same_rows(
        bloom_filtered_join(left_df, right_df, "key", how, null_safe).collect(),
        expected,
    )


def test_null_join_keys_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    left_df = spark.range(8000).withColumn("key", F.when(F.col("id") < 10, F.col("id")))
    joined_df = skew_safe_join(
        left_df, spark.range(5).toDF("key"), "key", "left", scatter_by=["id"]
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1500


def test_skew_safe_join_splits_hot_key_when_plain_join_does_not(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    left_df = spark.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    right_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        totals_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(skew_safe_join(left_df, right_df, "key"))
    assert not uses_skew_join(left_df.join(right_df, "key"))


def test_running_sum_numbers_duplicate_hot_key_rows_without_gaps(spark):
    rng = random.Random(1)
    rows = [("hot", 7)] * 600
    rows += [
        (rng.choice(["hot", "a", "z", None]), rng.randrange(20)) for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    expected = [
        (key, value, position)
        for key in ("hot", "a", "z", None)
        for position, value in enumerate(sorted(v for k, v in rows if k == key))
    ]
    assert_same_rows(
        with_exclusive_running_sum(df, ["key"], ["value"], F.lit(1), "n").collect(),
        expected,
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    sizes = {"one": 1, "two": 2, "odd": 501, None: 800}
    values = {
        key: [rng.randint(-300, 300) for _ in range(n)] for key, n in sizes.items()
    }
    df = spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "key string, x int"
    )
    medians_df = (
        rank_distinct_values(df, ["key"], "x").groupBy("key").agg(median_of("x"))
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values.items()
    }


def test_merged_intervals_count_each_key_once_per_day(spark):
    rng = random.Random(3)
    spans = [
        (rng.randrange(6), rng.randint(-70, 10), rng.randint(0, 9)) for _ in range(60)
    ]
    intervals_df = spark.createDataFrame(
        [(key, day(start), day(start + length)) for key, start, length in spans],
        "key int, start_date date, end_date date",
    )
    merged_df = merge_intervals(intervals_df, ["key"]).withColumn("open", F.lit(1))
    daily_counts_df = sum_active_weights_by_day(
        merged_df, build_calendar(spark, day(-50), day(0)), [], ["open"]
    )
    active = {
        n: {key for key, s, length in spans if s <= n <= s + length}
        for n in range(-51, 1)
    }
    assert_same_rows(
        daily_counts_df.select(
            "calendar_date", "open", "open_in", "open_out"
        ).collect(),
        [
            (
                day(n),
                len(active[n]),
                len(active[n] - active[n - 1]),
                len(active[n - 1] - active[n]),
            )
            for n in range(-50, 1)
        ],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(1000), 1000)
    edges = [*itertools.pairwise(chain), *[(2000, n) for n in range(2001, 2500)]]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (4000, 4000)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    groups = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        list(range(1000)),
        list(range(2000, 2500)),
        [3000, 3001, 3002],
    ]


def test_star_centered_on_smallest_node_converges_in_one_iteration(spark):
    star_df = spark.range(20_000).select(
        F.col("id").alias("node"), F.lit(0).alias("neighbour")
    )
    with mock.patch.object(
        components, "_choose_leaders", wraps=components._choose_leaders
    ) as spy:
        labels_df = connected_components(star_df)
    assert labels_df.groupBy("component").count().collect() == [(0, 20_000)]
    assert spy.call_count == 1


def make_baskets(spark, baskets: list[set[int]], min_support: int):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    with_duplicates_df = spark.createDataFrame(rows + rows[::5], "basket int, item int")
    return itemsets.build_baskets(with_duplicates_df, min_support)


def test_frequent_pairs_are_exact_with_large_and_oversized_baskets(spark):
    rng = random.Random(5)
    sizes = [200, 199, 150, 140, 130, 129, 128, 65, 64] + [
        rng.randint(1, 5) for _ in range(300)
    ]
    baskets = [set(rng.sample(range(200), size)) for size in sizes]
    counts = Counter(
        pair for b in baskets for pair in itertools.combinations(sorted(b), 2)
    )
    pairs_df = itemsets.frequent_pairs(make_baskets(spark, baskets, 5), 5).select(
        "a", "b", "together"
    )
    assert_same_rows(
        pairs_df.collect(), [(*pair, n) for pair, n in counts.items() if n >= 5]
    )


def test_frequent_itemsets_finds_all_sizes_and_flags_maximal_sets(spark):
    rng = random.Random(6)
    baskets = [set(rng.sample(range(12), rng.randint(1, 5))) for _ in range(60)]
    baskets += [set(range(12))] + [set(range(3, 9))] * 3
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for items in itertools.combinations(sorted(basket), size)
    )
    frequent = {items: n for items, n in counts.items() if n >= 4}
    expected = [
        (list(items), n, not any(set(items) < set(other) for other in frequent))
        for items, n in frequent.items()
    ]
    assert max(map(len, frequent)) == 6
    assert_same_rows(
        itemsets.frequent_itemsets(make_baskets(spark, baskets, 4), 4).collect(),
        expected,
    )


def test_oversized_basket_counts_in_every_itemset_and_is_split_across_partitions(spark):
    rng = random.Random(7)
    bundles = [set(range(start, start + 4)) for start in range(0, 600, 3)]
    baskets = [bundle for bundle in bundles for _ in range(rng.randint(1, 3))]
    counts = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in itertools.combinations(sorted(basket), n)
    )
    baskets_df = make_baskets(spark, [*baskets, set(range(3000))], 3)
    actual = itemsets.frequent_itemsets(baskets_df, 3).drop("maximal").collect()
    assert_same_rows(
        actual, [(list(items), n + 1) for items, n in counts.items() if n >= 2]
    )
    suffixes_df = itemsets._explode_suffixes(baskets_df.filter(F.size("items") > 4))
    assert suffixes_df.select(F.spark_partition_id()).distinct().count() > 2
