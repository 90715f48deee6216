"""Customer coupon holdings, both current and at the time of purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.coupons import BIRTHDAY, OTHER, coupon_kind
from patronmart.operators.intervals import first_uncovered_day
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import collect_order_dates
from patronmart.plans.lines import customer_lines
from patronmart.plans.wallet import (
    EXPIRY_ORDER,
    coupon_validity_intervals,
    rank_coupons,
    held_coupons,
)
from patronmart.sources.tables import Source, open_tables


def valid_coupon_ranks(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank unexpired coupons by expiry date within each customer and kind (birthday or other)."""
    as_of = as_of or today()
    keys = ["customer", "kind"]
    detail_cols = ["coupon", "coupon_event", "expires_dt"]
    holdings = held_coupons(open_tables(spark, source).coupons, as_of).select(
        *keys, *detail_cols
    )
    return rank_coupons(holdings, [*EXPIRY_ORDER, "coupon_event"]).select(
        *keys,
        "row_no",
        *detail_cols,
        F.datediff("expires_dt", F.lit(as_of)).alias("days_left"),
    )


def coupons_held_at_purchase(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count the valid coupons per customer and purchase date, and find the next one to expire.

    A customer's coupons with the same dates are pre-aggregated into one row before the join to
    purchase dates. Where a code has overlapping validity intervals, only the earliest is counted.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    purchases = collect_order_dates(customer_lines(tables.order_lines, as_of))
    filters = {f"{kind}_held": F.col("kind") == kind for kind in (BIRTHDAY, OTHER)}
    intervals = (
        coupon_validity_intervals(tables.coupons)
        .withColumn("kind", coupon_kind())
        .select("customer", "kind", "coupon", "start_date", "end_date")
        .distinct()
        .withColumn("counts_from", first_uncovered_day(["customer", "kind", "coupon"]))
        .groupBy("customer", "start_date", "counts_from", "end_date")
        .agg(
            F.min("coupon").alias("coupon"),
            *[F.count_if(cond).alias(name) for name, cond in filters.items()],
        )
    )
    valid_dates = F.filter(
        "dates", lambda day: day.between(F.col("start_date"), F.col("end_date"))
    )
    holdings = skew_safe_join(intervals, purchases, "customer").withColumn(
        "order_date", F.explode(valid_dates)
    )
    all_purchase_dates = purchases.select(
        "customer", F.explode("dates").alias("order_date")
    )
    is_counted = F.col("order_date") >= F.col("counts_from")
    next_expiring = F.min(F.when(F.isnotnull("coupon"), F.struct("end_date", "coupon")))
    return (
        all_purchase_dates.unionByName(holdings.drop("dates"), allowMissingColumns=True)
        .groupBy("customer", "order_date")
        .agg(
            *[
                F.sum(F.when(is_counted, F.col(name)).otherwise(0)).alias(name)
                for name in filters
            ],
            next_expiring["coupon"].alias("next_coupon"),
            F.datediff(next_expiring["end_date"], "order_date").alias("days_left"),
        )
    )
