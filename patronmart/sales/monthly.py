"""Sales by calendar month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import month_of, months_apart
from patronmart.functions.money import total
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import customer_lines, lines_with_goods, sold_lines
from patronmart.plans.masters import (
    customer_codes,
    goods_categories,
    filter_known_customers,
)
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import Source, open_tables

# Buyers who order again within this many months are "repeat"; after a longer gap, "returning".
REPEAT_MONTHS = 12


def monthly_sales_rollup(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Roll up the mart's sales, orders and buyers by ship month and goods type.

    `total_level` is 0 for a month and type, 1 for a monthly subtotal and 2 for the grand total.
    Buyers and orders are rolled up separately, because two distinct counts in one rollup would
    expand every line into nine rows.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    dimensions = ["ship_month", "goods_type"]
    level = F.bit_count(F.grouping_id())
    lines = (
        lines_with_goods(tables, as_of)
        .filter(F.isnotnull("ship_dt"))
        .withColumn("ship_month", month_of("ship_date"))
    )
    buyer_sales = lines.groupBy("customer", *dimensions).agg(
        F.sum("value").alias("value")
    )
    # A buyer's first row counts towards the grand total, and their first row in a month towards
    # its subtotal. Flagging them reuses the partitioning and avoids a distinct count's shuffle.
    prev_month = F.lag("ship_month").over(
        Window.partitionBy("customer").orderBy("ship_month")
    )
    max_level = (
        F.when(prev_month.isNull(), 2)
        .when(prev_month != F.col("ship_month"), 1)
        .otherwise(0)
    )
    sales = (
        filter_known_customers(buyer_sales, tables.customers)
        .withColumn("top_level", max_level)
        .rollup(dimensions)
        .agg(
            level.alias("total_level"),
            total(F.col("value") * F.col("customer_rows")).alias("net_sales"),
            F.count_if(level <= F.col("top_level")).alias("buyers"),
        )
    )
    distinct_orders = lines.select("customer", "order_id", *dimensions).distinct()
    order_counts = (
        skew_safe_join(distinct_orders, customer_codes(tables.customers), "customer")
        .rollup(dimensions)
        .agg(
            level.alias("total_level"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    join_keys = ["total_level", *dimensions]
    report = skew_safe_join(sales, order_counts, join_keys, null_safe=True)
    return report.select(*join_keys, "net_sales", "order_count", "buyers")


def monthly_tax_split(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Split monthly gross sales into net sales and tax, by the tax rate on the order date."""
    as_of = as_of or today()
    return (
        sold_lines(open_tables(spark, source).order_lines, as_of)
        .filter(F.isnotnull("price") & F.isnotnull("qty"))
        .groupBy("order_month", "tax_percent")
        .agg(
            F.count("*").alias("line_count"),
            total(F.col("price") * F.col("qty")).alias("gross"),
            total("value").alias("net_sales"),
        )
        .withColumn("tax", F.col("gross") - F.col("net_sales"))
    )


def new_repeat_returning_sales(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Segment monthly buyers, orders and sales by new, repeat and returning customers."""
    as_of = as_of or today()
    lines = customer_lines(open_tables(spark, source).order_lines, as_of)
    buyer_month_keys = ["customer", "order_month"]
    prev_month = F.lag("order_month").over(
        Window.partitionBy("customer").orderBy("order_month")
    )
    segment = (
        F.when(prev_month.isNull(), "new")
        .when(months_apart("order_month", prev_month) <= REPEAT_MONTHS, "repeat")
        .otherwise("returning")
    )
    buyer_months = lines.groupBy(buyer_month_keys).agg(F.sum("value").alias("value"))
    buyer_months = checkpoint(buyer_months.withColumn("buyer_kind", segment))
    keys = ["order_month", "buyer_kind"]
    sales = buyer_months.groupBy(keys).agg(
        F.count("*").alias("buyers"), total("value").alias("net_sales")
    )
    # Customers can share an order id, so per-customer order counts are not additive.
    order_counts = (
        skew_safe_join(
            lines.select(*buyer_month_keys, "order_id").distinct(),
            buyer_months.drop("value"),
            buyer_month_keys,
        )
        .groupBy(keys)
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    return sales.join(order_counts, keys).select(
        *keys, "buyers", "order_count", "net_sales"
    )


def top_goods_by_month(
    spark: SparkSession, source: Source, as_of: date | None = None, places: int = 10
) -> DataFrame:
    """List each category's best-selling goods by month, with their rank in the previous month.

    Sales are aggregated per goods code first, so window partitions are bounded by catalogue size.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("order_month", "category_medium")
    goods_window = Window.partitionBy("category_medium", "goods").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(goods_window) == F.add_months(
        "order_month", -1
    )
    return (
        sold_lines(tables.order_lines, as_of)
        .groupBy("order_month", "goods")
        .agg(
            total("value").alias("net_sales"),
            F.count_distinct("customer").alias("buyers"),
        )
        .join(goods_categories(tables.goods_work), "goods")
        .withColumn(
            "place",
            F.row_number()
            .over(rank_window.orderBy(F.desc("net_sales"), "goods"))
            .cast("long"),
        )
        .select(
            *"order_month category_medium place goods net_sales buyers".split(),
            F.when(is_consecutive, F.lag("place").over(goods_window)).alias(
                "previous_place"
            ),
        )
        .filter(F.col("place") <= places)
    )
