"""Order fulfilment reports: cancellation and return rates, and the shipping backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.orders import is_live
from patronmart.operators.intervals import (
    build_calendar,
    sum_active_weights_by_day,
    first_uncovered_day,
)
from patronmart.plans.lines import priced_lines, sold_lines
from patronmart.rules import HISTORY_START
from patronmart.sources.tables import Source, open_tables


def cancel_return_rates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report cancelled and returned lines and void orders by month and payment method.

    An order is void if all its lines, across all months and methods, are cancelled or returned.
    """
    as_of = as_of or today()
    lines = priced_lines(open_tables(spark, source).order_lines)
    group_keys = ["order_month", "method_name"]
    order_has_live_line = F.max("has_live_line").over(Window.partitionBy("order_id"))
    return (
        lines.groupBy(
            "order_id", *group_keys, (F.col("order_date") <= as_of).alias("reported")
        )
        .agg(
            F.count("*").alias("lines"),
            F.count("cancel_dt").alias("cancelled"),
            F.count_if(F.isnull("cancel_dt") & F.isnotnull("return_dt")).alias(
                "returned"
            ),
            F.max(is_live()).alias("has_live_line"),
        )
        .withColumn("survives", order_has_live_line)
        .filter("reported")
        .groupBy(group_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("returned").alias("returned"),
            ((F.sum("cancelled") + F.sum("returned")) / F.sum("lines")).alias(
                "lost_share"
            ),
            F.count("order_id").alias("order_count"),
            F.count_if(F.isnotnull("order_id") & ~F.col("survives")).alias(
                "void_orders"
            ),
        )
    )


def shipping_backlog(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    since: date = HISTORY_START,
) -> DataFrame:
    """Report the daily backlog of unshipped lines, orders and value excluding tax.

    A line is open from its order date to the day before it ships. To avoid double counting, it
    only adds to the open order count on days not covered by an earlier line of the same order.
    """
    as_of = as_of or today()
    lines = sold_lines(open_tables(spark, source).order_lines, as_of)
    open_periods = (
        lines.withColumns(
            {
                "start_date": F.col("order_date"),
                "end_date": F.least(F.date_sub("ship_date", 1), F.lit(as_of)),
            }
        )
        .groupBy("order_id", "start_date", "end_date")
        .agg(F.count("*").alias("lines"), F.sum("value").alias("value"))
        .withColumn("order_from", first_uncovered_day(["order_id"]))
        .groupBy("start_date", "order_from", "end_date")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("value").alias("value"),
            F.count("order_id").alias("orders"),
        )
    )
    is_order_level = F.col("for_orders")
    intervals = open_periods.withColumn(
        "for_orders", F.explode(F.lit([False, True]))
    ).select(
        F.when(is_order_level, F.col("order_from"))
        .otherwise(F.col("start_date"))
        .alias("start_date"),
        "end_date",
        F.when(~is_order_level, F.col("lines")).alias("open_lines"),
        F.when(is_order_level, F.col("orders")).alias("open_orders"),
        F.when(~is_order_level, F.col("value")).alias("open_value"),
    )
    weight_cols = ["open_lines", "open_orders", "open_value"]
    backlog = sum_active_weights_by_day(
        intervals, build_calendar(spark, since, as_of), [], weight_cols
    )
    return backlog.select("calendar_date", *weight_cols)
