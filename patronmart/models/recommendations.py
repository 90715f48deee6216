"""Product recommendations based on customers with similar preferences.

A customer's profile is their top two product lines by number of distinct goods purchased. The
catalogue is ranked once per profile, and each customer gets the top-ranked goods they have not
bought. Cost therefore scales with the number of customers, not with customer or product pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import month_end
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import customer_lines
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import Source, open_tables

# Score weights by segment: all customers, then those sharing the first and second product line.
WEIGHTS = (1, 20, 14)
# Shares are stored as fixed-point integers so that sums, and therefore ties, are deterministic.
FIXED_POINT_SCALE = 10**12


def _build_profiles(lines: DataFrame, goods_work: DataFrame) -> DataFrame:
    """Return each customer's `profile` and purchased goods (`owned`, bounded by catalogue size)."""
    product_lines = goods_work.groupBy("goods").agg(
        F.coalesce(F.min("category_line"), F.lit("")).alias("taste")
    )
    ranked_product_lines = F.sort_array(
        F.collect_list(F.struct(-F.size("owned"), "taste"))
    )
    return (
        skew_safe_join(lines, product_lines, "goods")
        .groupBy("customer", "taste")
        .agg(F.collect_set("goods").alias("owned"))
        .groupBy("customer")
        .agg(
            F.slice(ranked_product_lines["taste"], 1, len(WEIGHTS) - 1).alias(
                "profile"
            ),
            F.flatten(F.collect_list("owned")).alias("owned"),
        )
    )


def _score_goods(customers: DataFrame) -> DataFrame:
    """Score all goods per profile by weighted purchase share across the profile's segments."""
    # A null `taste` is the global segment, which scores goods that no similar customer has bought.
    segments = F.posexplode(F.array_prepend("profile", F.lit(None).cast("string")))
    segments = segments.alias("position", "taste")
    share = F.col("owners") / F.sum("owners").over(Window.partitionBy("taste"))
    shares = (
        customers.select("profile", F.explode("owned").alias("goods"))
        .select("goods", segments)
        .groupBy("taste", "goods")
        .agg(F.count("*").alias("owners"))
        .withColumn("share", F.ceil(share * FIXED_POINT_SCALE))
    )
    profiles = customers.select("profile").distinct().select("profile", segments)
    profiles = profiles.withColumn("weight", F.get(F.lit(list(WEIGHTS)), "position"))
    return (
        skew_safe_join(shares, profiles, "taste", null_safe=True)
        .groupBy("profile", "goods")
        .agg(
            (
                F.sum(F.col("share") * F.col("weight"))
                / (FIXED_POINT_SCALE * sum(WEIGHTS))
            ).alias("score")
        )
    )


def recommend(lines: DataFrame, goods_work: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased goods for each customer in `lines`.

    Candidates must appear in both `lines` and the product master.
    """
    customers = checkpoint(_build_profiles(lines, goods_work))
    ranked_goods = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "goods", "score"))
    )
    rankings = (
        _score_goods(customers).groupBy("profile").agg(ranked_goods.alias("ranking"))
    )
    # At most size(owned) candidates are filtered out, so the rest of the ranking is not needed.
    candidates = F.slice("ranking", 1, F.size("owned") + count)
    unpurchased = F.filter(
        "head", lambda item: ~F.array_contains("owned", item["goods"])
    )
    return (
        skew_safe_join(customers, rankings, "profile", "left")
        .select("customer", "owned", candidates.alias("head"))
        .select(
            "customer",
            F.posexplode(F.slice(unpurchased, 1, count)).alias("position", "pick"),
        )
        .select(
            "customer",
            (F.col("position") + 1).alias("place"),
            "pick.goods",
            "pick.score",
        )
    )


def goods_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    count: int = 10,
    held_out_months: int = 6,
) -> DataFrame:
    """Recommend goods that each customer has not bought yet.

    The latest `held_out_months` calendar months are held out for evaluation.
    Pass 0 to train on all data through `as_of`.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    train_lines = customer_lines(
        tables.order_lines, min(as_of, month_end(as_of, -held_out_months))
    )
    return recommend(train_lines, tables.goods_work, count)
