"""Column subsets of the purchase mart that can be computed without building the full mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronmart.clock import today
from patronmart.marts.history import (
    history_aggregates,
    build_mart_rows,
    order_frequency_rank,
    shipments,
)
from patronmart.marts.lists import build_mart_lists
from patronmart.marts.order_mart import run_date_columns
from patronmart.plans.lines import lines_with_goods
from patronmart.sources.tables import Source, open_tables


def mart_customers(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the customers in the purchase mart, with the run date columns."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    date_columns = run_date_columns(as_of)
    customers = build_mart_rows(
        lines_with_goods(tables, as_of).select("customer").distinct(), tables
    )
    return customers.withColumns(date_columns).select(*date_columns, "customer")


def recency_and_frequency(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's order frequency, first and last order and ship dates, and recency."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    metrics = (
        shipments(tables, as_of).groupBy("customer").agg(*history_aggregates(as_of))
    )
    return build_mart_rows(metrics, tables).select(
        *"customer order_times first_order_date last_order_date".split(),
        *"first_ship_date last_ship_date days_from_last_purchase".split(),
    )


def customer_ranks(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's frequency rank."""
    as_of = as_of or today()
    return order_frequency_rank(spark, source, as_of).select("customer", "f_rank")


def all_time_lists(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's all-time purchase lists."""
    as_of = as_of or today()
    return build_mart_lists(spark, source, as_of, ("all",))


def one_year_lists(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's purchase lists for orders in the past year."""
    as_of = as_of or today()
    return build_mart_lists(spark, source, as_of, ("one_year",))
