"""The daily refresh of both marts, and reports computed from the stored tables."""

import functools
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.text import is_non_empty
from patronmart.marts.coupon_mart import COUPON_MART, publish_coupon_mart
from patronmart.marts.order_mart import DEFAULT_SEGMENT, ORDER_MART, publish_order_mart
from patronmart.marts.stored import get_stored_as_of_date, get_mart_table
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sources.tables import MART_SOURCES, Source, open_tables

# Publish the cheaper mart first, so that a failure between the two wastes little work.
PUBLISHERS = {
    COUPON_MART: publish_coupon_mart,
    ORDER_MART: functools.partial(publish_order_mart, patchable=True),
}


def refresh(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date | None = None,
    database: str | None = None,
    grace: int = 0,
) -> DataFrame:
    """Rebuild both marts under `target` for one date, today by default; return control totals.

    Nothing is written unless all five sources pass schema validation. Each mart is replaced
    atomically, so after a failure at any point the marts stay readable and a rerun completes the
    refresh. Once a `database` has been given, its views track every later build of the marts.
    `grace` is the number of previous snapshots to retain for in-flight readers.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    tables.check(*MART_SOURCES)
    for mart, publish in PUBLISHERS.items():
        if database:
            get_mart_table(spark, target, mart).expose(f"{database}.{mart}")
        publish(spark, tables, target, as_of, grace)
    return compute_control_totals(spark, target)


def compute_control_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return each mart's as-of date, row and customer counts, and a total for reconciliation.

    The control total is the number of purchase days in the purchase mart, and the number of rows
    with a coupon in the coupon mart.
    """

    def summarize_mart(mart: str, control_total: Column) -> DataFrame:
        mart_df = get_mart_table(spark, target, mart).read()
        return mart_df.agg(
            F.lit(mart).alias("mart"),
            F.lit(get_stored_as_of_date(spark, target, mart)).alias("as_of"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer").alias("customer_count"),
            control_total.alias("control_total"),
        )

    purchase_days = F.zeroifnull(F.sum("order_times"))
    coupon_rows = F.count(F.coalesce("hb_coupon_expires_dt", "coupon_expires_dt_1"))
    return summarize_mart(ORDER_MART, purchase_days).union(
        summarize_mart(COUPON_MART, coupon_rows)
    )


def refresh_marts(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Refresh both stored marts to `as_of`, and return their control totals.

    A target with no marts yet is first backfilled with the previous day, so that there is always
    an earlier day to compare with.
    """
    as_of = as_of or today()
    target = target or new_scratch_folder(spark)
    tables = open_tables(spark, source)
    if get_stored_as_of_date(spark, target, ORDER_MART) is None:
        refresh(spark, tables, target, as_of - timedelta(days=1))
    return refresh(spark, tables, target, as_of)


def mart_segment_report(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Report size, reach, coupons and sales per campaign segment (frequency rank and activity).

    Reads the stored marts, building one only if it is missing. `as_of` defaults to their stored
    date, and a mart stored for a different date raises ValueError. Known customers with no
    purchases get rank F0.
    """
    target = target or new_scratch_folder(spark)
    stored_dates = {
        mart: day
        for mart in PUBLISHERS
        if (day := get_stored_as_of_date(spark, target, mart))
    }
    as_of = as_of or max(stored_dates.values(), default=today())
    for mart, day in stored_dates.items():
        if day != as_of:
            raise ValueError(
                f"{mart} is stored as of {day}, not {as_of}; refresh it first"
            )
    for mart in PUBLISHERS.keys() - stored_dates.keys():
        PUBLISHERS[mart](spark, source, target, as_of)

    flags = {
        "reachable": is_non_empty("line_id"),
        "with_birthday_coupon": F.isnotnull("hb_coupon_expires_dt"),
        "with_other_coupon": F.isnotnull("coupon_expires_dt_1"),
    }
    profiles = get_mart_table(spark, target, COUPON_MART).read()
    return (
        profiles.groupBy("customer")
        .agg(*[F.max(flag).alias(name) for name, flag in flags.items()])
        .join(get_mart_table(spark, target, ORDER_MART).read(), "customer", "left")
        .fillna(DEFAULT_SEGMENT)
        .groupBy(*DEFAULT_SEGMENT)
        .agg(
            F.count("*").alias("customer_count"),
            *[F.count_if(name).alias(name) for name in flags],
            F.sum("total_in_a_month").alias("month_sales"),
            F.avg("one_year_ltv").alias("mean_one_year_ltv"),
        )
    )
