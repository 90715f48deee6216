"""Subscription sales and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import days_since, month_of
from patronmart.functions.money import total
from patronmart.functions.orders import is_first_delivery
from patronmart.plans.lines import sold_lines
from patronmart.plans.masters import contract_starts, with_contract_start
from patronmart.sources.tables import Source, open_tables


def subscription_month_sales(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report subscription sales by ship month and stage: first, continuing or no contract date."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = sold_lines(tables.order_lines, as_of).filter(
        F.isnotnull("regular_sales") & F.isnotnull("ship_dt")
    )
    stage = (
        F.when(F.isnull("regular_contract_date"), "no_contract")
        .when(is_first_delivery(), "first")
        .otherwise("continuing")
    )
    return (
        with_contract_start(lines, tables.regulars)
        .groupBy(month_of("ship_date").alias("ship_month"), stage.alias("stage"))
        .agg(
            F.count_distinct("regular_sales").alias("contracts"),
            F.count_distinct("order_id").alias("order_count"),
            total("value").alias("net_sales"),
        )
    )


def subscription_survival(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    max_inactive_days: int = 120,
) -> DataFrame:
    """Compute Kaplan-Meier subscription survival by quarterly cohort and delivery number.

    A subscription has churned after more than `max_inactive_days` without a delivery. Active
    subscriptions are right-censored at their latest delivery.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lifetime_counts = (
        sold_lines(tables.order_lines, as_of)
        .select("regular_sales", "order_date")
        .distinct()
        .groupBy("regular_sales")
        .agg(
            F.count("*").cast("int").alias("deliveries"),
            (days_since(F.max("order_date"), as_of) > max_inactive_days).alias(
                "has_ended"
            ),
        )
        .join(contract_starts(tables.regulars), "regular_sales")
        .groupBy(
            F.trunc("regular_contract_date", "quarter").alias("cohort_quarter"),
            "deliveries",
        )
        .agg(F.count("*").alias("contracts"), F.count_if("has_ended").alias("ended"))
    )
    is_last_delivery = F.col("delivery_no") == F.col("deliveries")
    cumulative_window = Window.partitionBy("cohort_quarter").orderBy("delivery_no")
    return (
        lifetime_counts.withColumn(
            "delivery_no", F.explode(F.sequence(F.lit(1), "deliveries"))
        )
        .groupBy("cohort_quarter", "delivery_no")
        .agg(
            F.sum("contracts").alias("at_risk"),
            F.sum(F.when(is_last_delivery, F.col("ended")).otherwise(0)).alias("ended"),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(cumulative_window),
        )
    )
