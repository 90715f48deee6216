"""Repurchase intervals and replenishment due dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.operators.ranking import value_at
from patronmart.plans.days import collect_order_dates
from patronmart.plans.lines import live_lines, sold_lines
from patronmart.sources.tables import Source, open_tables


def purchase_dates_and_gaps(lines: DataFrame) -> DataFrame:
    """Return sorted order `dates` and the `gaps` in days between them, per customer and goods.

    Both arrays hold at most one entry per calendar day.
    """
    gap_count = F.size("dates") - 1
    gaps = F.zip_with(
        F.slice("dates", 2, gap_count), F.slice("dates", 1, gap_count), F.datediff
    )
    valid_lines = lines.filter(F.isnotnull("customer") & F.isnotnull("goods"))
    history = collect_order_dates(valid_lines, ["customer", "goods"]).withColumn(
        "dates", F.sort_array("dates")
    )
    return history.withColumn("gaps", gaps)


def repurchase_intervals(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute repeat buyer counts and repurchase interval statistics for each goods code.

    The median and 90th percentile are exact, computed from a histogram of gaps per goods code.
    """
    as_of = as_of or today()
    history = purchase_dates_and_gaps(
        sold_lines(open_tables(spark, source).order_lines, as_of)
    )
    cumulative_window = Window.partitionBy("goods").orderBy("gap")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.col("ties")
    gap_count = F.col("size")
    return (
        history.select("goods", F.posexplode_outer("gaps").alias("gap_no", "gap"))
        .groupBy("goods", "gap")
        .agg(
            F.count("gap").alias("ties"),
            F.count_if(F.isnull("gap_no")).alias("once"),
            F.count_if(F.col("gap_no") == 0).alias("again"),
        )
        .withColumns(
            {
                "before": F.sum(frequency).over(cumulative_window) - frequency,
                "size": F.sum(frequency).over(full_window),
            }
        )
        .groupBy("goods")
        .agg(
            F.sum(F.col("once") + F.col("again")).alias("buyers"),
            F.sum("again").alias("repeat_buyers"),
            F.sum(frequency).alias("gap_count"),
            F.try_divide(F.sum(F.col("gap") * frequency), F.sum(frequency)).alias(
                "mean_days"
            ),
            value_at("gap", gap_count / 2).alias("median_days"),
            value_at("gap", gap_count * 9 / 10).alias("p90_days"),
        )
    )


def replenishment_due(
    spark: SparkSession, source: Source, as_of: date | None = None, days_ahead: int = 30
) -> DataFrame:
    """List customer and goods pairs due for replenishment, based on their median repurchase gap.

    Pairs that already have an order dated after `as_of` are excluded.
    """
    as_of = as_of or today()
    history = purchase_dates_and_gaps(
        live_lines(open_tables(spark, source).order_lines)
    )
    lower_median_index = (F.size("dates") / 2).cast("int") - 1
    last_order_date = F.array_max("dates")
    cycle_days = F.get(F.sort_array("gaps"), lower_median_index)
    return history.select(
        "customer",
        "goods",
        F.size("dates").cast("long").alias("purchase_days"),
        last_order_date.alias("last_order_date"),
        cycle_days.alias("cycle_days"),
        F.date_add(last_order_date, cycle_days).alias("due_date"),
    ).filter(
        (F.col("purchase_days") > 1)
        & (F.col("last_order_date") <= as_of)
        & F.col("due_date").between(as_of, as_of + timedelta(days=days_ahead))
    )
