"""Customer purchase history at daily grain.

Per-customer windows run over days, never over order lines. This bounds skew: even a shared account
with billions of lines contributes at most one row per calendar day to a task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import live_lines
from patronmart.plans.masters import typed_goods
from patronmart.sources.tables import ShopTables


def customer_date_window() -> WindowSpec:
    """Return a per-customer window ordered by date, cumulative through the current row's date."""
    return Window.partitionBy("customer").orderBy("order_date")


def purchase_days(lines: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per customer and order date, with `measures` and a 1-based `order_rank`."""
    keys = ["customer", "order_date"]
    days = (
        lines.groupBy(keys).agg(*measures)
        if measures
        else lines.select(keys).distinct()
    )
    return days.withColumn("order_rank", F.row_number().over(customer_date_window()))


def collect_order_dates(
    lines: DataFrame, keys: Sequence[str] = ("customer",)
) -> DataFrame:
    """Collect each key's distinct order dates into `dates`."""
    return lines.groupBy(*keys).agg(F.collect_set("order_date").alias("dates"))


def flagged_lines(tables: ShopTables, as_of: date) -> DataFrame:
    """Left-join live lines that have a customer and an order date to the product master.

    Lines fan out to one row per matching product row. `counts` flags lines eligible for the
    purchase mart: those ordered on or before `as_of` whose goods are in the master.
    """
    return flag_lines(tables.order_lines, tables.goods_work, as_of)


def flag_lines(order_lines: DataFrame, goods_work: DataFrame, as_of: date) -> DataFrame:
    """Apply the `flagged_lines` logic to `order_lines`, preserving any extra columns."""
    lines = live_lines(order_lines).filter(
        F.isnotnull("customer") & F.isnotnull("order_dt")
    )
    goods = typed_goods(goods_work).withColumn("listed", F.lit(True))
    is_eligible = F.isnotnull("listed") & (F.col("order_date") <= as_of)
    return skew_safe_join(lines, goods, "goods", "left").withColumn(
        "counts", is_eligible
    )


def basket() -> Column:
    """Aggregate flagged lines into `basket`, the distinct goods of the eligible lines."""
    return F.collect_set(F.when(F.col("counts"), F.col("goods"))).alias("basket")


def rank_purchase_days(daily_df: DataFrame) -> DataFrame:
    """Add purchase mart ranks to flagged lines that are pre-aggregated to a few rows per day.

    `order_rank` is the running count of purchase days and `first_ship_date` is their earliest ship
    date. `max_order_rank` counts all of the customer's order dates, so `order_rank` never reaches
    it if the customer has a future-dated order or a day with no goods in the product master.
    """
    # Within each day, sort eligible rows first, starting with the earliest ship date.
    order_by = ["order_date", F.desc("counts"), F.asc_nulls_last("ship_date")]
    window = Window.partitionBy("customer").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_day = ~F.equal_null("order_date", F.lag("order_date").over(window))
    window_cols = {
        "order_rank": F.count_if(F.col("opens_day") & F.col("counts")).over(
            running_window
        ),
        "max_order_rank": F.count_if("opens_day").over(full_window),
        "first_ship_date": F.min(F.when(F.col("counts"), F.col("ship_date"))).over(
            running_window
        ),
    }
    return (
        daily_df.withColumn("opens_day", is_new_day)
        .withColumns(window_cols)
        .drop("opens_day")
    )


def order_days(tables: ShopTables, as_of: date) -> DataFrame:
    """Return one row per customer and date with a live line, ranked by `rank_purchase_days`.

    `is_purchase_day` flags dates with an eligible line, and `basket` holds those lines' goods.
    """
    return aggregate_by_day(flagged_lines(tables, as_of), basket())


def aggregate_by_day(flagged_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate flagged lines to one ranked row per customer and order date, with `measures`."""
    min_ship_date = F.min(F.when(F.col("counts"), F.col("ship_date"))).alias(
        "ship_date"
    )
    grouped = flagged_df.groupBy("customer", "order_date")
    daily_df = grouped.agg(F.max("counts").alias("counts"), min_ship_date, *measures)
    return (
        rank_purchase_days(daily_df)
        .withColumnRenamed("counts", "is_purchase_day")
        .drop("ship_date")
    )
