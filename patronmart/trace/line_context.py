"""Trace the joins that enrich purchase mart lines with master data and customer order history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.marts.order_base import build_enriched_lines
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import order_days
from patronmart.plans.lines import lines_with_goods, live_lines, sold_lines, with_goods
from patronmart.plans.masters import contract_starts, with_contract_start
from patronmart.sources.tables import ShopTables, Source, open_tables


def lines_per_customer_row(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Inner join sold lines to customers. Unmatched keys are dropped and duplicate keys fan out."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = sold_lines(tables.order_lines, as_of).select("id", "order_id", "customer")
    return skew_safe_join(
        lines, tables.customers.select("customer", "guid"), "customer"
    )


def lines_per_goods_row(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Inner join sold lines to the goods master, which drops fees and discontinued goods."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = with_goods(sold_lines(tables.order_lines, as_of), tables.goods_work)
    return lines.select("id", "goods", "product_name", "product_kbn", "category_line")


def order_day_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct order dates per customer over live lines, before the goods join drops any."""
    return (
        live_lines(open_tables(spark, source).order_lines)
        .groupBy("customer")
        .agg(F.count_distinct("order_date").alias("max_order_rank"))
    )


def line_day_counts(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return sold lines with `max_order_rank`, the rank that marks the customer's latest order."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = sold_lines(tables.order_lines, as_of).select("id", "customer", "order_date")
    return skew_safe_join(lines, order_day_counts(spark, tables), "customer")


def contract_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contract start date of each subscription that has one."""
    return contract_starts(open_tables(spark, source).regulars)


def line_contract_dates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all sold lines with their subscription's contract start date, if any."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = sold_lines(tables.order_lines, as_of).select("id", "regular_sales")
    return with_contract_start(lines, tables.regulars)


def _lines_with_order_days(tables: ShopTables, as_of: date) -> DataFrame:
    days = skew_safe_join(
        order_days(tables, as_of), tables.customers.select("customer"), "customer"
    )
    return skew_safe_join(
        lines_with_goods(tables, as_of), days, ["customer", "order_date"]
    )


def line_ranks(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each mart line's order date rank per customer. Same-day orders share a rank."""
    as_of = as_of or today()
    lines = _lines_with_order_days(open_tables(spark, source), as_of)
    return lines.select("id", "customer", "order_date", "order_rank")


def line_first_ship_dates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each mart line's running minimum ship date, the start date for lifetime value."""
    as_of = as_of or today()
    lines = _lines_with_order_days(open_tables(spark, source), as_of)
    return lines.select("id", "customer", "order_date", "ship_date", "first_ship_date")


def wide_lines(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the mart lines with all order, goods and derived columns, each uniquely named."""
    as_of = as_of or today()
    return build_enriched_lines(open_tables(spark, source), as_of)
