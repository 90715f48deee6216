"""Forecast a customer's first-year value from their first weeks."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import month_start
from patronmart.functions.money import total
from patronmart.models.learning import with_features
from patronmart.plans.days import customer_date_window, purchase_days
from patronmart.plans.lines import customer_lines
from patronmart.rules import YEAR_DAYS
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import Source, open_tables

# Customers above this value quantile are downweighted to affect the fit as if they were at it.
OUTLIER_QUANTILE = 0.99


def _build_first_year_features(lines: DataFrame, early_days: int) -> DataFrame:
    """Compute each customer's first-year value, and features from their first `early_days` only."""
    tenure_days = F.col("age")
    is_subscribed = F.col("subscribed")
    in_early_period = tenure_days <= early_days
    in_second_half = tenure_days.between(early_days // 2, early_days)

    def sum_value_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("value")))

    return (
        purchase_days(
            lines,
            F.sum("value").alias("value"),
            F.max(F.isnotnull("regular_sales")).alias("subscribed"),
        )
        .withColumn(
            "age",
            F.datediff("order_date", F.min("order_date").over(customer_date_window())),
        )
        .groupBy("customer")
        .agg(
            F.min("order_date").alias("first_order_date"),
            sum_value_if(in_early_period).alias("early_value"),
            sum_value_if(tenure_days <= YEAR_DAYS).alias("year_value"),
            sum_value_if(in_early_period & (tenure_days > 0)).alias("repeat_value"),
            sum_value_if(in_second_half & is_subscribed).alias(
                "closing_delivery_value"
            ),
            F.count_if(in_early_period & (tenure_days > 0)).alias("repeat_days"),
            F.count_if(in_second_half).alias("closing_days"),
            F.count_if(in_early_period & is_subscribed).alias("deliveries"),
            F.max(F.when(in_early_period, tenure_days)).alias("last_age"),
        )
    )


def _with_predicted_value(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add a `prediction` of the value after the early period, using weighted least squares."""
    magnitude = F.greatest(F.abs("year_value"), F.abs("early_value")).cast("double")
    label = (F.col("year_value") - F.col("early_value")).cast("double")
    cap, min_label, max_label = training_df.agg(
        F.percentile_approx(F.when(magnitude > 0, magnitude), OUTLIER_QUANTILE),
        F.min(label),
        F.max(label),
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    weight = (cap / F.greatest(magnitude, F.lit(cap))) ** 2
    weighted_df = training_df.select(
        "features", label.alias("label"), weight.alias("weight")
    )
    regression = LinearRegression(weightCol="weight", regParam=1.0, solver="normal")
    return regression.fit(weighted_df).transform(scoring_df)


def ltv_forecast(
    spark: SparkSession, source: Source, as_of: date | None = None, early_days: int = 90
) -> DataFrame:
    """Forecast first-year value for customers acquired in the last 20 months and past `early_days`.

    The model is trained on all customers acquired before them. `year_value` is null until the
    customer's first year is complete.
    """
    as_of = as_of or today()
    lines = customer_lines(open_tables(spark, source).order_lines, as_of)
    customers = checkpoint(_build_first_year_features(lines, early_days))
    feature_cols = customers.drop("customer", "first_order_date", "year_value").columns
    customers = with_features(
        customers, [*map(F.col, feature_cols), F.col("repeat_days") > 0]
    )

    first_order_date = F.col("first_order_date")
    cutoff_date = month_start(as_of, -20)
    scoring_df = customers.filter(
        first_order_date.between(cutoff_date, as_of - timedelta(days=early_days))
    )
    has_full_year = first_order_date <= as_of - timedelta(days=YEAR_DAYS)
    return _with_predicted_value(
        customers.filter(first_order_date < cutoff_date), scoring_df
    ).select(
        "customer",
        "first_order_date",
        "early_value",
        F.when(has_full_year, F.col("year_value")).alias("year_value"),
        (F.col("early_value") + F.greatest("prediction", F.lit(0.0))).alias("forecast"),
    )
