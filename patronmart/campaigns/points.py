"""Loyalty points that are about to expire."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import month_of
from patronmart.functions.text import is_non_empty
from patronmart.marts.history import order_frequency_rank
from patronmart.sources.tables import Source, open_tables


def point_expiry_outlook(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum outstanding point balances by expiry month and frequency rank, to plan reminders.

    Customer rows are deduplicated by latest expiry date, with ties broken by the larger balance.
    `reachable_points` includes only customers with a messaging ID.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    balances = (
        tables.customers.groupBy("customer")
        .agg(
            F.max(F.struct("expires_dt", "point")).alias("balance"),
            F.max(is_non_empty("line_id")).alias("reachable"),
        )
        .select("customer", "reachable", "balance.*")
        .filter((F.col("expires_dt") >= as_of) & (F.col("point") > 0))
    )
    reachable_points = F.when(F.col("reachable"), F.col("point")).otherwise(0)
    return (
        balances.join(order_frequency_rank(spark, tables, as_of), "customer", "left")
        .fillna({"f_rank": "F0"})
        .groupBy(month_of("expires_dt").alias("expiry_month"), "f_rank")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("point").alias("points"),
            F.sum(reachable_points).alias("reachable_points"),
        )
    )
