"""Exact frequent pair and itemset mining over baskets."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import checkpoint, written

# Up to this many of the largest baskets are probed for candidate pairs instead of being exploded.
MAX_UNEXPANDED_BASKETS = 32
# Baskets with more items than this are split into blocks of this size and spread across tasks.
BLOCK_SIZE = 64


def build_baskets(df: DataFrame, min_support: int) -> DataFrame:
    """Aggregate (basket, item) rows into one row per basket with its sorted distinct `items`.

    Items with fewer than `min_support` rows cannot be in a frequent itemset and are dropped, but
    their baskets are retained. Basket size is therefore bounded by the number of frequent items,
    regardless of the input row count.
    """
    frequent_items = df.groupBy("item").count().filter(F.col("count") >= min_support)
    item_if_frequent = F.when(F.isnotnull("count"), F.col("item"))
    return checkpoint(
        skew_safe_join(df, frequent_items, "item", "left")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set(item_if_frequent)).alias("items"))
    )


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs `a` < `b` that co-occur in at least `min_support` baskets.

    Returns the support count of the pair (`together`) and of each item (`support_a`, `support_b`).

    The largest baskets are never exploded into pairs. A frequent pair must occur in some basket
    outside the `min_support - 1` largest, so candidates are generated from the other baskets only.
    The oversized baskets that contain both items are then added to each candidate's count.
    """
    size = F.size("items")
    sizes = baskets.select(size.alias("size")).orderBy(F.desc("size"))
    is_expandable = size <= min(
        (row.size for row in sizes.take(min(min_support, MAX_UNEXPANDED_BASKETS + 1))),
        default=0,
    )
    frequent_items = checkpoint(
        baskets.withColumn("giant", F.when(~is_expandable, F.col("basket")))
        .select("giant", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("support"), F.collect_list("giant"))
        .filter(F.col("support") >= min_support)
    )
    pairs = _count_cooccurrences(baskets.filter(is_expandable).select("items"))
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs, frequent_items.toDF(side, f"support_{side}", f"giants_{side}"), side
        )
    pair_support = F.col("together") + F.size(F.array_intersect("giants_a", "giants_b"))
    return (
        pairs.withColumn("together", pair_support)
        .filter(F.col("together") >= min_support)
        .drop("giants_a", "giants_b")
    )


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find sorted sets of two or more `items` with support (`together`) of at least `min_support`.

    Itemsets grow one item at a time, using only items that were frequent extensions of the parent
    prefix. Baskets with the same prefix and extensions are merged into one weighted row.
    `maximal` flags itemsets that have no frequent superset.
    """
    pairs = frequent_pairs(baskets, min_support).select(
        F.array("a", "b").alias("items"), "together"
    )
    levels = [written(pairs)]
    paired_items = levels[0].select(F.explode("items").alias("item")).distinct()
    basket_items = baskets.filter(F.size("items") > 2).select(
        "basket", F.explode("items").alias("item")
    )
    prefixes = _extend_prefixes(
        _merge_duplicate_prefixes(
            skew_safe_join(basket_items, paired_items, "item", "left_semi")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .withColumns({"stem": F.slice("items", 1, 0), "weight": F.lit(1)})
        )
    )
    while not levels[-1].isEmpty():
        prefixes = _extend_prefixes(
            _merge_duplicate_prefixes(_prune_candidates(prefixes, levels[-1]))
        )
        candidates = prefixes.select("stem", "weight", F.explode("items").alias("item"))
        support_counts = candidates.groupBy(
            F.array_append("stem", F.col("item")).alias("items")
        ).agg(F.sum("weight").alias("together"))
        levels.append(written(support_counts.filter(F.col("together") >= min_support)))

    itemsets = functools.reduce(DataFrame.union, levels)
    subsets = itemsets.select("items", F.explode("items").alias("item")).select(
        F.array_remove("items", F.col("item")).alias("items"),
        F.lit(False).alias("maximal"),
    )
    return itemsets.join(subsets.distinct(), "items", "left").fillna({"maximal": True})


def _explode_suffixes(baskets: DataFrame) -> DataFrame:
    """Emit one row per basket and `item` with the `items` after it, repartitioning large baskets."""
    size, offset = F.size("items"), F.col("offset")
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_baskets = baskets.filter(size <= BLOCK_SIZE).withColumn("offset", F.lit(0))
    large_baskets = (
        baskets.filter(size > BLOCK_SIZE)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), size - 1, F.lit(BLOCK_SIZE)))
        )
        .repartition(num_partitions, "items", "offset")
    )
    block_items = F.posexplode(F.slice("items", offset + 1, BLOCK_SIZE)).alias(
        "position", "item"
    )
    return (
        small_baskets.union(large_baskets)
        .select("*", block_items)
        .withColumn("items", F.slice("items", offset + F.col("position") + 2, size))
    )


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count co-occurring item pairs. Pairs are aggregated map-side before being shuffled."""
    pairs = _explode_suffixes(baskets).select(
        F.col("item").alias("a"), F.explode("items").alias("b")
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each of its candidate items, keeping later items as candidates."""
    extended_prefix = F.array_append("stem", F.col("item")).alias("stem")
    return _explode_suffixes(prefixes).select(extended_prefix, "items", "weight")


def _merge_duplicate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Merge duplicate rows by summing their weights, and materialize them before expansion."""
    return written(
        prefixes.groupBy("stem", "items").agg(F.sum("weight").alias("weight"))
    )


def _prune_candidates(prefixes: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Keep items that extend their prefix to a frequent itemset; drop rows with fewer than two."""
    extensions = (
        frequent_sets.groupBy(F.slice("items", 1, F.size("items") - 1).alias("stem"))
        .agg(F.collect_list(F.element_at("items", -1)).alias("extensions"))
        .filter(F.size("extensions") > 1)
    )
    return (
        skew_safe_join(prefixes, extensions, "stem")
        .withColumn("items", F.sort_array(F.array_intersect("items", "extensions")))
        .filter(F.size("items") > 1)
    )
