"""Approximate distinct buyers per category over any month range, and pairwise category overlap."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.estimates.merging import merger
from patronmart.plans.lines import customer_lines
from patronmart.plans.masters import goods_categories
from patronmart.sinks.scratch import checkpoint, new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import ShopTables, Source, open_tables

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_BITS = 14
# 2^15 hashes take about 256 KB. Exact below that count; above it, the error is 0.55% of the union.
THETA_BITS = 15


def _category_lines(tables: ShopTables, as_of: date) -> DataFrame:
    """Return one row per order line and category.

    `buyer` is a numeric hash of the customer ID, because sketches ignore empty strings.
    """
    lines = customer_lines(tables.order_lines, as_of).withColumn(
        "buyer", F.xxhash64("customer")
    )
    return lines.join(goods_categories(tables.goods_work), "goods")


def _estimate_buyers(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def buyer_summaries(tables: ShopTables, as_of: date) -> DataFrame:
    """Compute the exact `line_count` and a HyperLogLog buyer `sketch` per month and category."""
    return (
        _category_lines(tables, as_of)
        .groupBy("order_month", "category_medium")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("buyer", HLL_BITS).alias("sketch"),
        )
    )


def estimate_buyers_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct buyers per category over a month range, using only the summaries."""
    in_range = summaries.filter(F.col("order_month").between(first_month, last_month))
    return in_range.groupBy("category_medium").agg(
        _estimate_buyers("sketch").alias("buyers")
    )


def approx_buyer_counts(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the buyer summaries and estimate monthly and trailing 12-month distinct buyers."""
    as_of = as_of or today()
    table = SnapshotTable(
        spark, f"{target or new_scratch_folder(spark)}/buyer_summaries"
    )
    summaries = table.publish(
        buyer_summaries(open_tables(spark, source), as_of), as_of.isoformat()
    )
    keys = ["order_month", "category_medium"]
    trailing_12m = (
        summaries.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .withColumn("order_month", F.add_months("order_month", "later"))
        .groupBy(keys)
        .agg(_estimate_buyers("sketch").alias("buyers_12m"))
    )
    monthly = summaries.select(
        *keys, "line_count", F.hll_sketch_estimate("sketch").alias("buyers")
    )
    return monthly.join(trailing_12m, keys)


def approx_audience_overlap(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Estimate the buyer union and intersection sizes for every pair of categories.

    Order lines are aggregated to one theta sketch per category. Pairs are generated from category
    names only, one per output row, which avoids a customer-level self-join.
    """
    as_of = as_of or today()
    category_sketches = checkpoint(
        _category_lines(open_tables(spark, source), as_of)
        .withColumn("merger", merger())
        .groupBy(F.col("category_medium").alias("name"), "merger")
        .agg(F.theta_sketch_agg("buyer", THETA_BITS).alias("sketch"))
        .groupBy("name")
        .agg(F.theta_union_agg("sketch", THETA_BITS).alias("sketch"))
    )
    subsequent_names = F.slice("names", F.col("position") + 2, F.size("names"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_BITS)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return (
        category_sketches.agg(F.sort_array(F.collect_list("name")).alias("names"))
        .select("names", F.posexplode("names").alias("position", "category_a"))
        .select("category_a", F.explode(subsequent_names).alias("category_b"))
        .repartition(spark.sparkContext.defaultParallelism, "category_b")
        .join(category_sketches.toDF("category_a", "sketch_a"), "category_a")
        .join(category_sketches.toDF("category_b", "sketch_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("in_either"),
            overlap.alias("in_both"),
        )
        .withColumn("in_both", F.least("in_both", "in_either"))
    )
