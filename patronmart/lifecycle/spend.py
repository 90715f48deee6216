"""Customer spend metrics: RFM scores, spend deciles and trailing-year totals."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import days_since
from patronmart.functions.money import AMOUNT, total
from patronmart.operators.intervals import to_boundary_events, merge_intervals
from patronmart.operators.ranking import rank_distinct_values
from patronmart.plans.lines import customer_lines
from patronmart.rules import YEAR_DAYS
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import Source, open_tables

NUM_SCORE_BANDS = 5
DECILES = 10


def _band_number(position: Column, num_bands: int) -> Column:
    """Map a 0-based position among `size` rows to one of `num_bands` equal bands (1-based)."""
    return (F.call_function("div", position * num_bands, F.col("size")) + 1).cast("int")


def _band_start(band: Column, num_bands: int) -> Column:
    """Return the first position in a band."""
    return F.call_function(
        "div", (band - 1) * F.col("size") + num_bands - 1, F.lit(num_bands)
    )


def rfm_scores(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend.

    A score is the quintile given by the number of customers who rank strictly lower, so ties get
    the same score. To avoid a global sort of customers, exact quintile thresholds are computed from
    the distinct values and each customer is compared against them.
    """
    as_of = as_of or today()
    customers = checkpoint(
        customer_lines(open_tables(spark, source).order_lines, as_of)
        .groupBy("customer")
        .agg(
            days_since(F.max("order_date"), as_of).alias("recency_days"),
            F.count_distinct("order_date").alias("frequency"),
            total("value").alias("spend"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    unpivoted = customers.unpivot(
        [],
        [metric.cast(AMOUNT).alias(name) for name, metric in metrics.items()],
        "measure",
        "merit",
    )
    # Safe to collect: one row per measure and score.
    thresholds = (
        rank_distinct_values(unpivoted, ["measure"], "merit")
        .groupBy(
            "measure", _band_number(F.col("before"), NUM_SCORE_BANDS).alias("score")
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for measure, score, threshold in sorted(thresholds):
        scores[measure] = F.when(metrics[measure] >= threshold, score).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def spend_deciles(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Split the trailing year's buyers into deciles by spend, highest spenders first.

    Customers with equal spend are interchangeable in every metric, so each distinct spend value is
    allocated across the deciles that its position range overlaps.
    """
    as_of = as_of or today()
    customer_spend = (
        customer_lines(open_tables(spark, source).order_lines, as_of)
        .filter(F.col("order_date") >= as_of - timedelta(days=YEAR_DAYS))
        .groupBy("customer")
        .agg(total("value").alias("spend"))
    )
    start = F.col("before")
    end = F.col("before") + F.col("ties")
    decile = F.col("decile")
    decile_range = F.sequence(
        _band_number(start, DECILES), _band_number(end - 1, DECILES)
    )
    num_customers = F.least(end, _band_start(decile + 1, DECILES)) - F.greatest(
        start, _band_start(decile, DECILES)
    )
    deciles = (
        rank_distinct_values(customer_spend, [], "spend", descending=True)
        .withColumn("decile", F.explode(decile_range))
        .filter(num_customers > 0)
        .groupBy("decile")
        .agg(
            F.sum(num_customers).alias("customer_count"),
            total(F.col("spend") * num_customers).alias("net_sales"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
    )
    # Unpartitioned windows are safe here: there are at most ten rows.
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        *[
            F.sum("net_sales").over(w).cast("double")
            for w in (running_window, full_window)
        ]
    )
    return deciles.withColumn("cumulative_share", share)


def trailing_year_spend(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    lines_per_task: int = 200_000,
) -> DataFrame:
    """Compute trailing-year spend, purchase days and distinct goods per customer and purchase day.

    Each purchase and its goods code are counted for a one-year interval, and overlapping intervals
    for the same goods code are merged. Every metric is then a running sum over interval start and
    end events, which avoids collecting sets of goods.

    Spark would size partitions by shuffle bytes, but sorting and aggregating these narrow rows
    takes many times that much memory. So after the initial aggregation, the data is repartitioned
    to one task per `lines_per_task` input lines.
    """
    as_of = as_of or today()
    order_lines = open_tables(spark, source).order_lines
    min_partitions = math.ceil(order_lines.count() / lines_per_task)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    lines = customer_lines(order_lines, as_of).withColumnRenamed(
        "order_date", "start_date"
    )
    end_date = F.date_add("start_date", YEAR_DAYS)
    daily_spend = lines.groupBy("customer", "start_date").agg(
        total("value").alias("spend")
    )
    goods_days = lines.select("customer", "goods", "start_date").dropna().distinct()
    goods_days = goods_days.repartition(num_partitions, "customer", "goods")
    goods_intervals = merge_intervals(
        goods_days.withColumn("end_date", end_date), ["customer", "goods"]
    )
    intervals = daily_spend.withColumn("end_date", end_date).unionByName(
        goods_intervals.select("customer", "start_date", "end_date"),
        allowMissingColumns=True,
    )

    sign = F.col("sign")
    spend = F.col("spend")
    is_spend_event = F.isnotnull("spend")
    daily_deltas = (
        to_boundary_events(intervals)
        .filter(F.col("calendar_date") <= as_of)
        .withColumnRenamed("calendar_date", "order_date")
        .repartition(num_partitions, "customer", "order_date")
        .groupBy("customer", "order_date")
        .agg(
            F.max(F.when(sign > 0, spend)).alias("day_spend"),
            F.sum(F.when(sign > 0, spend).otherwise(-spend)).alias("year_spend"),
            F.sum(F.when(is_spend_event, sign).otherwise(0)).alias("year_days"),
            F.sum(F.when(is_spend_event, 0).otherwise(sign)).alias("year_goods"),
        )
        .repartition(num_partitions, "customer")
    )
    running_window = Window.partitionBy("customer").orderBy("order_date")
    purchase_date = F.when(F.isnotnull("day_spend"), F.col("order_date"))
    prev_date = F.max(purchase_date).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_deltas.select(
        "customer",
        "order_date",
        "day_spend",
        *[
            F.sum(c).over(running_window).alias(c)
            for c in ("year_spend", "year_days", "year_goods")
        ],
        F.datediff("order_date", prev_date).alias("days_since_previous"),
    ).filter(F.isnotnull("day_spend"))
