"""Purchase mart metrics over a customer's full history: frequency, dates, recency and LTV."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart import rules
from patronmart.clock import today
from patronmart.functions.dates import days_since
from patronmart.functions.goods import is_makeup, is_skincare
from patronmart.functions.money import to_sen
from patronmart.functions.orders import frequency_rank, is_active
from patronmart.plans.days import (
    basket,
    customer_date_window,
    flagged_lines,
    rank_purchase_days,
    purchase_days,
)
from patronmart.plans.lines import lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.sources.tables import ShopTables, Source, open_tables

NTH_SHIP_DATES = {"second_ship_date": 2, "third_ship_date": 3, "forth_ship_date": 4}
LTV_WINDOWS = {"one_year_ltv": rules.YEAR_DAYS, "two_year_ltv": rules.TWO_YEAR_DAYS}


def value_in_sen() -> Column:
    return to_sen(F.col("net_price")) * F.col("qty")


def build_mart_rows(
    metrics: DataFrame, tables: ShopTables, sen: tuple[str, ...] = ()
) -> DataFrame:
    """Filter to known customers and convert the `sen` columns to yen, scaled by master rows."""
    return convert_sums_to_yen(filter_known_customers(metrics, tables.customers), sen)


def convert_sums_to_yen(metrics: DataFrame, sen: tuple[str, ...]) -> DataFrame:
    """Convert the `sen` columns to yen and multiply them by `customer_rows`, which is dropped."""
    yen_columns = {name: F.col(name) * F.col("customer_rows") / 100 for name in sen}
    return metrics.withColumns(yen_columns).drop("customer_rows")


def _kind_flags() -> dict[str, Column]:
    return {"has_skincare": is_skincare(), "has_makeup": is_makeup()}


def _trial_flags() -> dict[str, Column]:
    return {
        f"has_{name}": F.col("goods_type") == goods_type
        for name, goods_type in rules.TRIAL_SETS.items()
    }


def _shipment_flags() -> dict[str, Column]:
    return _kind_flags() | _trial_flags()


def _ship_date_if(condition: Column) -> Column:
    return F.when(condition, F.col("ship_date"))


def _frequency_aggregates(order_times: Column) -> list[Column]:
    return [
        frequency_rank(order_times).alias("f_rank"),
        order_times.cast("long").alias("order_times"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def _ship_date_aggregates(latest: str) -> list[Column]:
    rank = F.col("order_rank")
    return [
        F.min("ship_date").alias("first_ship_date"),
        *[
            F.min(_ship_date_if(rank == n)).alias(name)
            for name, n in NTH_SHIP_DATES.items()
        ],
        F.max(latest).alias("last_ship_date"),
    ]


def _recency_aggregates(as_of: date) -> list[Column]:
    last_skincare, last_makeup = (
        F.max(_ship_date_if(F.col(flag))) for flag in ("has_skincare", "has_makeup")
    )
    return [
        days_since(last_skincare, as_of).alias("days_from_last_skincare"),
        days_since(last_makeup, as_of).alias("days_from_last_make"),
        is_active(last_skincare, as_of, rules.SKINCARE_ACTIVE_DAYS).alias(
            "skincare_active"
        ),
        is_active(last_makeup, as_of, rules.MAKEUP_ACTIVE_DAYS).alias("make_active"),
        days_since(F.max("ship_date"), as_of).alias("days_from_last_purchase"),
    ]


def _ltv_aggregates() -> dict[str, Column]:
    """Return a sum of shipment values for each LTV window.

    `first_ship_date` is a running minimum by order date, so a later order that ships sooner does
    not shift the window start of an earlier one.
    """
    elapsed_days = F.datediff("ship_date", "first_ship_date")
    return {
        name: F.sum(F.when(elapsed_days <= days, F.col("sen")))
        for name, days in LTV_WINDOWS.items()
    }


def _trial_date_aggregates() -> list[Column]:
    return [
        F.min(_ship_date_if(F.col(f"has_{name}"))).alias(name)
        for name in rules.TRIAL_SETS
    ]


def shipments(tables: ShopTables, as_of: date) -> DataFrame:
    """Aggregate the mart's lines to one ranked row per customer, order date and ship date.

    Each row includes its `basket` and the customer's lifetime values in sen.
    """
    return rank_shipments(aggregate_shipments(flagged_lines(tables, as_of)))


def aggregate_shipments(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate flagged lines by shipment and any `extra_keys`.

    Spark sorts the lines to collect the baskets, so the product strings are first reduced to a
    single bitmask, `marks`.
    """
    conditions = _shipment_flags().values()
    bitmask = sum(
        F.when(condition, 1 << n).otherwise(0) for n, condition in enumerate(conditions)
    )
    encoded_lines = lines.withColumns({"sen": value_in_sen(), "marks": bitmask})
    grouped = encoded_lines.groupBy(
        "customer", "order_date", "counts", "ship_date", *extra_keys
    )
    return grouped.agg(
        F.sum("sen").alias("sen"), basket(), F.bit_or("marks").alias("marks")
    )


def rank_shipments(shipments_df: DataFrame) -> DataFrame:
    """Rank shipments, filter on `counts`, and add LTVs and flags. A shipment may span rows."""
    customer_window = Window.partitionBy("customer")
    ltv_columns = {
        name: agg.over(customer_window) for name, agg in _ltv_aggregates().items()
    }
    flags = {
        name: F.bit_get("marks", F.lit(n)) == 1
        for n, name in enumerate(_shipment_flags())
    }
    return (
        rank_purchase_days(shipments_df)
        .filter("counts")
        .withColumns(ltv_columns | flags)
    )


def history_aggregates(as_of: date) -> list[Column]:
    """Return all history metrics as aggregates over `shipments`, unaffected by duplicate rows."""
    return [
        *_frequency_aggregates(F.max("order_rank")),
        *_ship_date_aggregates(latest="ship_date"),
        *_recency_aggregates(as_of),
        *[F.max(name).alias(name) for name in LTV_WINDOWS],
        *_trial_date_aggregates(),
    ]


def order_frequency_rank(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank each customer F1 to F4 by purchase day count, with their first and last order dates."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    days = lines_with_goods(tables, as_of).select("customer", "order_date").distinct()
    return build_mart_rows(
        days.groupBy("customer").agg(*_frequency_aggregates(F.count("*"))), tables
    )


def nth_ship_dates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's first and last ship dates, and those of purchase days two to four."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    days = purchase_days(
        lines_with_goods(tables, as_of),
        F.min("ship_date").alias("ship_date"),
        F.max("ship_date").alias("latest"),
    )
    return build_mart_rows(
        days.groupBy("customer").agg(*_ship_date_aggregates(latest="latest")), tables
    )


def category_recency(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the days since each customer's last shipment for skincare, makeup and overall.

    A customer is active in skincare for 120 days after a shipment and in makeup for 180.
    Future ship dates produce negative day counts.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = lines_with_goods(tables, as_of).withColumns(_kind_flags())
    return build_mart_rows(
        lines.groupBy("customer").agg(*_recency_aggregates(as_of)), tables
    )


def customer_ltv(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum each customer's pre-tax sales shipped within one and two years of the first shipment."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    metrics = (
        lines_with_goods(tables, as_of)
        .groupBy("customer", "order_date", "ship_date")
        .agg(F.sum(value_in_sen()).alias("sen"))
        .withColumn("first_ship_date", F.min("ship_date").over(customer_date_window()))
        .groupBy("customer")
        .agg(*[agg.alias(name) for name, agg in _ltv_aggregates().items()])
    )
    return build_mart_rows(metrics, tables, sen=tuple(LTV_WINDOWS))


def trial_first_dates(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's first ship date for each of the four trial sets."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = lines_with_goods(tables, as_of).withColumns(_trial_flags())
    return build_mart_rows(
        lines.groupBy("customer").agg(*_trial_date_aggregates()), tables
    )
