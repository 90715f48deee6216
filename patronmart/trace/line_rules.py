"""Trace the result of each row-level purchase mart rule for every order line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import days_since, months_apart
from patronmart.functions.money import AMOUNT
from patronmart.functions.orders import (
    days_into_contract,
    delivery_number,
    first_delivery_flag,
)
from patronmart.marts.current_sales import sales_kind_conditions
from patronmart.marts.order_counts import order_count_conditions
from patronmart.plans.lines import priced_lines, with_goods
from patronmart.plans.masters import with_contract_start
from patronmart.sources.tables import Source, open_tables


def _read_priced_lines(spark: SparkSession, source: Source) -> DataFrame:
    return priced_lines(open_tables(spark, source).order_lines)


def _read_lines_with_goods(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(spark, source)
    return with_goods(tables.order_lines, tables.goods_work)


def _read_lines_with_contract_start(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(spark, source)
    lines = tables.order_lines.filter(F.isnotnull("regular_sales"))
    return with_contract_start(lines, tables.regulars)


def line_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's order and ship timestamps with their calendar dates."""
    return _read_priced_lines(spark, source).select(
        "id", "order_dt", "order_date", "ship_dt", "ship_date"
    )


def line_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each line's quantity and amount to double, and parse its delivery number from text."""
    return open_tables(spark, source).order_lines.select(
        "id",
        F.col("qty").cast("double"),
        F.col("amt").cast("double"),
        "regular",
        delivery_number().alias("delivery_no"),
    )


def line_ages(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return calendar days since each line's order and shipment, as used for recency and lists."""
    as_of = as_of or today()
    return _read_priced_lines(spark, source).select(
        "id",
        days_since("order_date", as_of).alias("days_since_order"),
        days_since("ship_date", as_of).alias("days_since_shipment"),
    )


def ship_month_offsets(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return calendar months from `as_of` to each ship date; 0 counts as current-month sales."""
    as_of = as_of or today()
    offset = months_apart("ship_date", F.lit(as_of))
    return _read_priced_lines(spark, source).select(
        "id", "ship_date", offset.alias("months_ahead")
    )


def tax_free_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's gross and net unit price, using the tax rate on its order date."""
    return _read_priced_lines(spark, source).select(
        "id", "order_date", "price", "tax_percent", "net_price"
    )


def line_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's sales value excluding tax. The stored amount is not used."""
    return _read_priced_lines(spark, source).select(
        "id", "net_price", "qty", F.col("value").cast(AMOUNT)
    )


def line_goods_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the goods type and its source columns for each line that matches the goods master."""
    source_columns = ["category_medium", "regular_flg", "product_kbn"]
    return _read_lines_with_goods(spark, source).select(
        "id", "goods", *source_columns, "goods_type"
    )


def line_sales_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each line's monthly sales categories, based on keywords in its goods type."""
    flags = [
        condition.alias(f"is_{kind}")
        for kind, condition in sales_kind_conditions().items()
    ]
    return (
        _read_lines_with_goods(spark, source)
        .select("id", "goods_type", *flags)
        .fillna(False)
    )


def line_order_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the counts each line qualifies its order for, by class, product line and product."""
    flags = [
        condition.alias(f"in_{metric}")
        for metric, condition in order_count_conditions().items()
    ]
    return (
        _read_lines_with_goods(spark, source)
        .select("id", "order_id", *flags)
        .fillna(False)
    )


def contract_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the whole days from contract start to shipment for each subscription line."""
    days = days_into_contract().alias("whole_days")
    return _read_lines_with_contract_start(spark, source).select(
        "id", "regular_contract_date", "ship_dt", days
    )


def first_delivery_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the subscription lines that count as first deliveries."""
    flag = first_delivery_flag().alias("first_regular_flg")
    return _read_lines_with_contract_start(spark, source).select(
        "id", "regular_sales", flag
    )
