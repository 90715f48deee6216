"""Date interval operators that work on endpoints, avoiding a range join to every covered day.

An interval is a row with `start_date` and `end_date`, both inclusive. Windows are partitioned by
key, so callers should first reduce each key to its distinct dates. Work per task is then bounded
by the date range, regardless of the key's original row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F


def _chronological_window(keys: Sequence[str], frame_end: int) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _day_after_previous_end(keys: Sequence[str]) -> Column:
    return F.date_add(F.max("end_date").over(_chronological_window(keys, -1)), 1)


def first_uncovered_day(keys: Sequence[str]) -> Column:
    """Return the first day on or after `start_date` not covered by the key's earlier intervals.

    Starting each interval on this day avoids double-counting a key where its intervals overlap.
    """
    return F.greatest("start_date", _day_after_previous_end(keys))


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into runs (gaps and islands).

    Returns one row per key and 1-based `run_no`, with its endpoints and interval count (`pieces`).
    """
    continues_run = F.col("start_date") <= _day_after_previous_end(keys)
    return (
        intervals.withColumn("_opens", F.when(continues_run, 0).otherwise(1))
        .withColumn(
            "run_no",
            F.sum("_opens").over(_chronological_window(keys, Window.currentRow)),
        )
        .groupBy(*keys, "run_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("pieces"),
        )
    )


def covers(periods_col: str, day: Column) -> Column:
    """Check whether any interval in the array column `periods_col` contains `day`."""
    return F.exists(
        periods_col,
        lambda period: day.between(period["start_date"], period["end_date"]),
    )


def to_boundary_events(intervals: DataFrame) -> DataFrame:
    """Emit two (calendar_date, sign) events per interval: +1 at its start, -1 after its end."""

    def build_event(day: Column, sign: int) -> Column:
        return F.struct(day.alias("calendar_date"), F.lit(sign).alias("sign"))

    events = F.array(
        build_event(F.col("start_date"), 1), build_event(F.date_add("end_date", 1), -1)
    )
    return intervals.filter(F.col("start_date") <= F.col("end_date")).select(
        "*", F.inline(events)
    )


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per `calendar_date` from `start` to `end`, inclusive."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date")
    )


def sum_active_weights_by_day(
    intervals: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Sum the weights of the intervals that are active on each of `days` (keys, calendar_date).

    For each weight column `w`, returns the active total `w`, the inflow `w_in` from intervals
    starting that day, and the outflow `w_out` from intervals that ended the day before. Events are
    pre-aggregated to one row per key and day before the running sum.
    """
    flows = [
        F.zeroifnull(F.sum(F.when(F.col("sign") == sign, F.col(weight)))).alias(
            f"{weight}_{direction}"
        )
        for weight in weight_cols
        for direction, sign in (("in", 1), ("out", -1))
    ]
    window = Window.partitionBy(*keys).orderBy("calendar_date")
    running_sums = {
        w: F.sum(F.col(f"{w}_in") - F.col(f"{w}_out")).over(window) for w in weight_cols
    }
    return (
        to_boundary_events(intervals)
        .unionByName(days.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
        .groupBy(*keys, "calendar_date")
        .agg(F.max("_wanted").alias("_wanted"), *flows)
        .withColumns(running_sums)
        .filter("_wanted")
        .drop("_wanted")
    )
