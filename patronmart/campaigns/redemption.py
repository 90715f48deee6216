"""Coupon issuance, redemption and attributed sales by campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.money import AMOUNT, total
from patronmart.operators.intervals import covers
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import collect_order_dates
from patronmart.plans.lines import customer_lines
from patronmart.plans.wallet import covered_periods
from patronmart.sources.tables import Source, open_tables

_COUPON_HOLDER_KEYS = ["customer", "coupon_event"]


def coupon_redemption(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count coupons issued, marked used and redeemed per campaign, and sum the attributed sales.

    A coupon is redeemed if its holder ordered under its campaign while it was valid. Coupons and
    order lines are never joined directly, as the many-to-many join would explode for shared
    accounts. Each side is instead checked against the other's dates, pre-aggregated per holder
    and campaign.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = customer_lines(tables.order_lines, as_of).filter(
        F.isnotnull("coupon_event")
    )
    issued = tables.coupons.filter(F.isnotnull("coupon_event"))

    is_redeemed = F.exists(
        "dates", lambda day: day.between(F.col("s_dt"), F.col("expires_dt"))
    )
    redemption_counts = (
        skew_safe_join(
            issued,
            collect_order_dates(lines, _COUPON_HOLDER_KEYS),
            _COUPON_HOLDER_KEYS,
            "left",
        )
        .groupBy("coupon_event", "coupon")
        .agg(F.max("used").alias("used"), F.max(is_redeemed).alias("redeemed"))
        .groupBy("coupon_event")
        .agg(
            F.count("*").alias("issued"),
            F.count_if("used").alias("marked_used"),
            F.count_if("redeemed").alias("redeemed"),
        )
    )
    sales = (
        skew_safe_join(
            lines,
            covered_periods(tables.coupons, _COUPON_HOLDER_KEYS),
            _COUPON_HOLDER_KEYS,
        )
        .filter(covers("periods", F.col("order_date")))
        .groupBy("coupon_event")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total("value").alias("net_sales"),
        )
    )
    return redemption_counts.join(sales, "coupon_event", "left").withColumns(
        {
            "order_count": F.zeroifnull("order_count"),
            "net_sales": F.zeroifnull("net_sales").cast(AMOUNT),
        }
    )
