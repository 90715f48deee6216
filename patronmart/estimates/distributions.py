"""Approximate monthly spend quantiles and heavy hitters in the order lines."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.estimates.merging import merger
from patronmart.functions.money import total
from patronmart.plans.lines import customer_lines
from patronmart.sources.tables import Source, open_tables

# The relative rank error of an estimated quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# A frequent-items sketch tracking k items miscounts by at most 3 / k of the rows. Tracking this
# many items per possible heavy hitter limits the error to a tenth of the share threshold.
TRACKED_ITEMS_PER_HEAVY_KEY = 30


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of spend per customer, for setting tiers and offers."""
    as_of = as_of or today()
    quantiles = F.percentile_approx(
        "spend", [pct / 100 for pct in percentiles], RANK_ACCURACY
    )
    return (
        customer_lines(open_tables(spark, source).order_lines, as_of)
        .groupBy("order_month", "customer")
        .agg(total("value").alias("spend"))
        .groupBy("order_month")
        .agg(F.count("*").alias("buyers"), quantiles.alias("spends"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "spends")).alias(
                "pct", "spend"
            ),
        )
        .select("order_month", "pct", "buyers", "spend")
    )


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    dimensions: Sequence[str] = ("customer", "goods"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: customers and products with at least `min_share` of all order lines.

    Frequent-items sketches are built in a single scan, so raw keys are never shuffled. The
    reporting threshold is 75% of `min_share`, to allow for sketch error in either direction.
    """
    max_items = F.lit(math.ceil(TRACKED_ITEMS_PER_HEAVY_KEY / min_share))
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    return (
        open_tables(spark, source)
        .order_lines.unpivot([], list(dimensions), "dimension", "code")
        .filter(F.isnotnull("code"))
        .withColumn("merger", merger())
        .groupBy("dimension", "merger")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", F.col("code"), max_items).alias(
                "sketch"
            ),
        )
        .groupBy("dimension")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "*",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
            ),
        )
        .filter(F.col("count") >= F.col("rows") * (0.75 * min_share))
        .select(
            "dimension",
            F.col("item").alias("code"),
            F.col("count").alias("estimated_lines"),
        )
    )
