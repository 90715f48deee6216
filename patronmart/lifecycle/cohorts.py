"""Cohort analysis: repeat purchases, retention, lifetime value and trial conversion."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import month_of, months_apart
from patronmart.functions.goods import is_full_size, is_subscription, is_trial
from patronmart.functions.money import AMOUNT, total
from patronmart.operators.ranking import median_of, rank_distinct_values
from patronmart.plans.days import customer_date_window, purchase_days
from patronmart.plans.lines import customer_lines, lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import YEAR_DAYS
from patronmart.sources.tables import Source, open_tables

CONVERSION_DAYS = (30, 90, 180)


def repeat_conversion_by_cohort(
    spark: SparkSession, source: Source, as_of: date | None = None, purchases: int = 3
) -> DataFrame:
    """Compute conversions and days from each early purchase to the next, by monthly cohort.

    The median is exact. Spark computes it from counts per distinct gap, and the date range bounds
    the number of distinct gaps.
    """
    as_of = as_of or today()
    daily_purchases = purchase_days(
        customer_lines(open_tables(spark, source).order_lines, as_of)
    )
    gap = F.col("gap")
    return (
        daily_purchases.withColumn(
            "gap",
            F.datediff(F.lead("order_date").over(customer_date_window()), "order_date"),
        )
        .filter(F.col("order_rank") <= purchases)
        .groupBy(
            F.col("order_rank").alias("purchase_no"),
            month_of("order_date").alias("cohort_month"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.count(gap).alias("converted"),
            *[
                F.count_if(gap <= limit).alias(f"within_{limit}")
                for limit in CONVERSION_DAYS
            ],
            F.median(gap).alias("median_days"),
        )
    )


def cohort_retention_value(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute monthly retention and cumulative value for each first-purchase cohort."""
    as_of = as_of or today()
    lines = customer_lines(open_tables(spark, source).order_lines, as_of)
    cohort_window = Window.partitionBy("cohort_month").orderBy("active_no")
    months_observed = months_apart(F.lit(as_of), "cohort_month") + 1
    active_months = (
        lines.groupBy("customer", "order_month")
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer"))
        )
        .groupBy(
            "cohort_month",
            months_apart("order_month", "cohort_month").alias("active_no"),
        )
        .agg(F.count("*").alias("buyers"), total("value").alias("sales"))
        .withColumns(
            {
                "cohort_size": F.first("buyers").over(cohort_window),
                "sales_so_far": F.sum("sales").over(cohort_window),
                "next_no": F.coalesce(
                    F.lead("active_no").over(cohort_window), months_observed
                ),
            }
        )
    )
    # Fill gaps: each month with sales also generates rows for the empty months that follow it.
    month_no = F.explode(F.sequence("active_no", F.col("next_no") - 1))

    def zero_fill(col_name: str) -> Column:
        return F.when(
            F.col("month_no") == F.col("active_no"), F.col(col_name)
        ).otherwise(0)

    return active_months.withColumn("month_no", month_no).select(
        "cohort_month",
        "month_no",
        "cohort_size",
        zero_fill("buyers").alias("buyers"),
        zero_fill("sales").cast(AMOUNT).alias("net_sales"),
        (zero_fill("buyers") / F.col("cohort_size")).alias("retention"),
        (F.col("sales_so_far").cast("double") / F.col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def ltv_by_entry_source(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compare first-order sources by first-year customer value and repeat rate.

    Only customers with a complete first year are included.
    """
    as_of = as_of or today()
    lines = customer_lines(open_tables(spark, source).order_lines, as_of)
    daily_purchases = purchase_days(
        lines,
        F.min(F.struct("order_dt", "id", "source"))["source"].alias("source"),
        F.sum("value").alias("value"),
    ).withColumns(
        {
            "entry_date": F.first("order_date").over(customer_date_window()),
            "source": F.first("source").over(customer_date_window()),
        }
    )
    keys = ["source", "entry_year"]
    customer_ltv = (
        daily_purchases.filter(F.col("entry_date") <= as_of - timedelta(days=YEAR_DAYS))
        .filter(F.datediff("order_date", "entry_date") <= YEAR_DAYS)
        .groupBy("customer", "source", F.year("entry_date").alias("entry_year"))
        .agg(total("value").alias("worth"), (F.count("*") > 1).alias("repeats"))
    )
    total_ltv = F.sum(F.col("worth") * F.col("ties")).cast("double")
    return (
        rank_distinct_values(
            customer_ltv, keys, "worth", F.count_if("repeats").alias("repeaters")
        )
        .groupBy(keys)
        .agg(
            F.sum("ties").alias("customer_count"),
            F.sum("repeaters").alias("repeaters"),
            (total_ltv / F.sum("ties")).alias("mean_value"),
            median_of("worth").alias("median_value"),
        )
    )


def trial_conversion(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Compute each trial set's conversion rate to a full-size purchase or a subscription.

    The conversion window starts when the trial first ships. Follow-up purchases are collected into
    sets of dates per customer to avoid a line-level self-join.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = lines_with_goods(tables, as_of)
    goals = {"full_size": is_full_size(), "subscribed": is_subscription()}
    trials = (
        lines.filter(is_trial() & F.isnotnull("ship_dt"))
        .groupBy("customer", F.col("category_medium").alias("trial"))
        .agg(F.min("ship_date").alias("start"))
    )
    follow_ups = (
        lines.filter(
            ~F.coalesce(is_trial(), F.lit(False)) & (is_full_size() | is_subscription())
        )
        .groupBy("customer")
        .agg(
            *[
                F.collect_set(F.when(cond, F.col("order_date"))).alias(goal)
                for goal, cond in goals.items()
            ]
        )
    )

    def has_converted(goal: str) -> Column:
        return F.exists(
            goal, lambda day: F.datediff(day, "start").between(1, within_days)
        )

    return (
        filter_known_customers(trials, tables.customers)
        .join(follow_ups, "customer", "left")
        .groupBy("trial", month_of("start").alias("start_month"))
        .agg(
            F.count("*").alias("triers"),
            *[F.count_if(has_converted(goal)).alias(goal) for goal in goals],
            F.count_if(has_converted("full_size") | has_converted("subscribed")).alias(
                "converted"
            ),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("triers"))
    )
