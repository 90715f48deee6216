"""Mart inputs: the source tables and the filtered order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronmart.clock import today
from patronmart.plans.lines import live_lines, sold_lines
from patronmart.sources.schemas import REQUIRED_COLUMNS
from patronmart.sources.tables import Source, open_tables

LINE_COLUMNS = REQUIRED_COLUMNS["order_lines"]


def read_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Read the customer master and validate its schema."""
    return open_tables(spark, source).customers


def read_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read all order lines, selecting the columns that the marts require."""
    return open_tables(spark, source).order_lines.select(LINE_COLUMNS)


def read_goods(spark: SparkSession, source: Source) -> DataFrame:
    """Read the product master and validate its schema."""
    return open_tables(spark, source).goods_work


def read_regulars(spark: SparkSession, source: Source) -> DataFrame:
    """Read the subscription records and validate their schema."""
    return open_tables(spark, source).regulars


def read_coupons(spark: SparkSession, source: Source) -> DataFrame:
    """Read the issued coupons and validate their schema."""
    return open_tables(spark, source).coupons


def live_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order lines that have not been cancelled or returned."""
    return live_lines(open_tables(spark, source).order_lines).select(LINE_COLUMNS)


def orders_until_as_of(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return active order lines, excluding those whose order date is null or after `as_of`."""
    as_of = as_of or today()
    return sold_lines(open_tables(spark, source).order_lines, as_of).select(
        LINE_COLUMNS
    )
