"""Historical and projected month-over-month transitions between frequency ranks."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import last_month_ends
from patronmart.functions.orders import frequency_rank
from patronmart.plans.days import collect_order_dates
from patronmart.plans.lines import customer_lines, lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import TOP_RANK
from patronmart.sources.tables import Source, open_tables

# A customer's state encodes their rank and active flag as 2 * (rank - 1) + active.
_NUM_STATES = 2 * TOP_RANK


def _build_monthly_transitions(
    customers: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return `before` and `after` snapshots per customer and pair of consecutive month ends.

    A snapshot holds the month end, the rank at that date, and the days since the last purchase.
    """

    def build_snapshot(month_end: Column) -> Column:
        past_dates = F.filter("dates", lambda day: day <= month_end)
        return F.struct(
            month_end.alias("month_end"),
            F.least(F.size(past_dates), F.lit(TOP_RANK)).alias("rank"),
            F.datediff(month_end, F.array_max(past_dates)).alias("idle_days"),
        )

    num_transitions = len(month_ends) - 1
    return (
        customers.select(
            F.transform(F.lit(month_ends), build_snapshot).alias("standings")
        )
        .select(
            F.slice("standings", 1, num_transitions).alias("before"),
            F.slice("standings", 2, num_transitions).alias("after"),
        )
        .select(F.inline(F.arrays_zip("before", "after")))
    )


def rank_migration(
    spark: SparkSession, source: Source, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Count customers per rank transition for each of the last `months` complete months."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    customers = filter_known_customers(
        collect_order_dates(lines_with_goods(tables, as_of)), tables.customers
    )
    return (
        _build_monthly_transitions(customers, last_month_ends(as_of, months + 1))
        .filter(F.col("after.rank") > 0)
        .groupBy(
            F.col("after.month_end").alias("month_end"),
            frequency_rank(F.col("before.rank")).alias("from_rank"),
            frequency_rank(F.col("after.rank")).alias("to_rank"),
        )
        .agg(F.count("*").alias("customer_count"))
    )


def rank_projection(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    months: int = 12,
    active_days: int = 120,
) -> DataFrame:
    """Project the distribution of current customers by rank and activity from past transitions.

    Fits a Markov chain on the last `months` months and runs it as many months ahead from the latest
    month end. No new customers are added, and states with no observed transitions are absorbing.
    """
    as_of = as_of or today()

    def encode_state(snapshot_col: str) -> Column:
        is_active = F.col(f"{snapshot_col}.idle_days") <= active_days
        return (F.col(f"{snapshot_col}.rank") - 1) * 2 + is_active.cast("int")

    month_ends = last_month_ends(as_of, months + 1)
    lines = customer_lines(open_tables(spark, source).order_lines, month_ends[-1])
    # Safe to collect: at most one row per state pair, plus one per state that new customers enter.
    transition_counts = (
        _build_monthly_transitions(collect_order_dates(lines), month_ends)
        .filter(F.col("after.rank") > 0)
        .groupBy(
            encode_state("before").alias("origin"), encode_state("after").alias("state")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("after.month_end") == month_ends[-1]).alias("present"),
        )
        .collect()
    )
    return _run_markov_chain(spark, transition_counts, months)


def _run_markov_chain(
    spark: SparkSession, transition_counts: list[Row], months: int
) -> DataFrame:
    initial_counts = np.zeros(_NUM_STATES)
    count_matrix = np.zeros((_NUM_STATES, _NUM_STATES))
    for row in transition_counts:
        initial_counts[row.state] += row.present
        if row.origin is not None:
            count_matrix[row.origin, row.state] = row.moves
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_probs = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    projections = [
        initial_counts @ np.linalg.matrix_power(transition_probs, step)
        for step in range(months + 1)
    ]

    flat_index = F.col("pos")
    return spark.tvf.posexplode(F.lit(np.concatenate(projections))).select(
        F.floor(flat_index / _NUM_STATES).cast("int").alias("months_ahead"),
        frequency_rank(F.floor(flat_index % _NUM_STATES / 2) + 1).alias("f_rank"),
        (flat_index % 2 == 1).alias("active"),
        F.col("col").alias("expected_customers"),
    )
