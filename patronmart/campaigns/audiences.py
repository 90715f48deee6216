"""Recipient lists and audiences for the messaging tool."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.coupons import is_birthday_coupon
from patronmart.functions.dates import days_since, month_end
from patronmart.functions.goods import is_lotion, is_serum, is_skincare
from patronmart.functions.text import comma_list, is_non_empty
from patronmart.operators.joins import skew_safe_join
from patronmart.operators.ranking import first_per_key
from patronmart.plans.lines import lines_with_goods, live_lines
from patronmart.plans.masters import filter_known_customers
from patronmart.plans.wallet import held_coupons
from patronmart.rules import SKINCARE_ACTIVE_DAYS, YEAR_DAYS
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import export_parquet
from patronmart.sources.tables import Source, open_tables


def _get_line_messaging_ids(customers: DataFrame) -> DataFrame:
    return customers.filter(is_non_empty("line_id")).select("customer", "line_id")


def coupon_expiry_reminders(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
    days_ahead: int = 7,
) -> DataFrame:
    """Build one reminder per messaging ID, listing its active, unused coupons that expire soon.

    A coupon code counts as used if any of its rows is marked used. The output overwrites any
    previous run in the folder for `as_of`.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    has_started = F.isnull("s_dt") | (F.col("s_dt") <= as_of)
    expiring_coupons = (
        held_coupons(tables.coupons, as_of)
        .filter(
            has_started & (F.col("expires_dt") <= as_of + timedelta(days=days_ahead))
        )
        .select("customer", "coupon", "expires_dt")
    )
    used_codes = tables.coupons.filter("used").select("coupon").distinct()
    unused = skew_safe_join(expiring_coupons, used_codes, "coupon", "left_anti")
    reminders = (
        skew_safe_join(
            unused, _get_line_messaging_ids(tables.customers).distinct(), "customer"
        )
        .groupBy("line_id")
        .agg(
            F.collect_set("coupon").alias("codes"),
            F.min("expires_dt").alias("first_expires_dt"),
        )
        .select(
            "line_id",
            F.size("codes").cast("long").alias("coupon_count"),
            comma_list(F.col("codes")).alias("coupon_list"),
            "first_expires_dt",
        )
    )
    output_path = (
        f"{target or new_scratch_folder(spark)}/coupon_expiry_reminders/{as_of}"
    )
    return export_parquet(reminders, output_path)


def _next_birthday(as_of: date) -> Column:
    """Return the first birthday on or after `as_of`. Feb 29 maps to Feb 28 in non-leap years."""
    age = as_of.year - F.year("birth")
    this_year = F.add_months("birth", age * 12)
    next_year = F.add_months("birth", (age + 1) * 12)
    return F.when(this_year >= as_of, this_year).otherwise(next_year)


def birthday_coupon_gaps(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find customers with a birthday by next month's end but no birthday coupon lasting to it."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    coupon_history = (
        tables.coupons.filter(is_birthday_coupon())
        .groupBy("customer")
        .agg(
            F.count_distinct("coupon").alias("past_coupons"),
            F.max("expires_dt").alias("last_expires_dt"),
        )
    )
    return (
        tables.customers.groupBy("customer")
        .agg(F.max("birth").alias("birth"))
        .select("customer", _next_birthday(as_of).alias("birthday"))
        .filter(F.col("birthday") <= month_end(as_of, 1))
        .join(coupon_history, "customer", "left")
        .filter(
            F.isnull("last_expires_dt") | (F.col("last_expires_dt") < F.col("birthday"))
        )
        .fillna({"past_coupons": 0})
    )


def winback_audience(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Select reachable, lapsed skincare buyers from the past year who have no future orders.

    Each row includes the last skincare product shipped and the earliest unused coupon expiry date.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    latest = F.min(F.struct(days_since("ship_date", as_of).alias("days"), "goods"))
    lapsed_customers = (
        lines_with_goods(tables, as_of)
        .filter(
            is_skincare() & (F.col("ship_date") >= as_of - timedelta(days=YEAR_DAYS))
        )
        .groupBy("customer")
        .agg(
            latest["days"].alias("days_from_last_skincare"),
            latest["goods"].alias("last_goods"),
        )
        .filter(F.col("days_from_last_skincare") > SKINCARE_ACTIVE_DAYS)
    )
    future_lines = live_lines(tables.order_lines).filter(F.col("order_date") > as_of)
    coupon_expiries = (
        held_coupons(tables.coupons, as_of)
        .filter(~F.equal_null("used", F.lit(True)))
        .groupBy("customer")
        .agg(F.min("expires_dt").alias("coupon_expires_dt"))
    )
    return (
        _get_line_messaging_ids(tables.customers)
        .groupBy("customer")
        .agg(F.min("line_id").alias("line_id"))
        .join(lapsed_customers, "customer")
        .join(future_lines.select("customer").distinct(), "customer", "left_anti")
        .join(coupon_expiries, "customer", "left")
    )


def cross_sell_audience(
    spark: SparkSession, source: Source, as_of: date | None = None, min_orders: int = 2
) -> DataFrame:
    """Select repeat buyers of a product line's lotion who have never bought its serum.

    Each row includes a serum to offer: the one with the most buyers in that product line.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = lines_with_goods(tables, as_of).filter(F.isnotnull("category_line"))
    keys = ["customer", "category_line"]
    serums = lines.filter(is_serum()).select(*keys, "goods").distinct()
    top_serums = first_per_key(
        filter_known_customers(serums, tables.customers)
        .groupBy("category_line", "goods")
        .count(),
        ["category_line"],
        [F.desc("count"), "goods"],
    )
    lotion_only_buyers = (
        lines.filter(is_lotion() | is_serum())
        .groupBy(keys)
        .agg(
            F.count_distinct("order_id").alias("lotion_orders"),
            F.max("order_date").alias("last_lotion_date"),
            F.max(is_serum()).alias("has_serum"),
        )
        .filter(~F.col("has_serum") & (F.col("lotion_orders") >= min_orders))
    )
    audience = filter_known_customers(lotion_only_buyers, tables.customers)
    return skew_safe_join(audience, top_serums, "category_line", "left").select(
        *keys, "lotion_orders", "last_lotion_date", F.col("goods").alias("offer_goods")
    )
