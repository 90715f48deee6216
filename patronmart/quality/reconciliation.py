"""Reconcile the raw order lines with the purchase mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.money import total
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import order_days
from patronmart.plans.lines import priced_lines
from patronmart.plans.masters import customer_codes, goods_codes, filter_known_customers
from patronmart.sources.tables import Source, open_tables


def dropped_lines_reconciliation(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Summarize all order lines by month and by the first reason, if any, the mart drops them.

    `mart_line_count` counts the retained lines after join fan-out from duplicate master rows.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    line_drop_reason = (
        F.when(F.isnotnull("cancel_dt"), "cancelled")
        .when(F.isnotnull("return_dt"), "returned")
        .when(F.isnull("order_date"), "undated")
        .when(F.col("order_date") > as_of, "future")
    )
    lookup_status = (
        F.when(F.isnull("customer_rows"), "unknown_customer")
        .when(F.isnull("goods_rows"), "unknown_goods")
        .otherwise("kept")
    )
    fanout_count = F.col("lines") * F.col("goods_rows") * F.col("customer_rows")
    line_totals = (
        skew_safe_join(
            priced_lines(tables.order_lines),
            goods_codes(tables.goods_work),
            "goods",
            "left",
        )
        .groupBy(
            "customer", "order_month", "goods_rows", line_drop_reason.alias("own_fault")
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("price") * F.col("qty")).alias("gross"),
        )
    )
    return (
        line_totals.join(customer_codes(tables.customers), "customer", "left")
        .withColumn("fate", F.coalesce("own_fault", lookup_status))
        .groupBy("order_month", "fate")
        .agg(
            F.sum("lines").alias("line_count"),
            total("gross").alias("gross"),
            F.sum(F.when(F.col("fate") == "kept", fanout_count).otherwise(0)).alias(
                "mart_line_count"
            ),
        )
    )


def latest_rank_mismatch(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find customers whose latest-purchase lists are null, and count the order dates responsible.

    These are dates after `as_of`, and dates with only goods missing from the product master.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    is_future = F.col("order_date") > as_of
    mismatches = (
        order_days(tables, as_of)
        .groupBy("customer")
        .agg(
            F.count_if("is_purchase_day").alias("order_times"),
            F.count("*").alias("max_order_rank"),
            F.count_if(is_future).alias("future_days"),
            F.count_if(~is_future & ~F.col("is_purchase_day")).alias("unlisted_days"),
        )
        .filter(F.col("order_times").between(1, F.col("max_order_rank") - 1))
    )
    return filter_known_customers(mismatches, tables.customers).drop("customer_rows")
