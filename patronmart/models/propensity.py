"""Propensity models for repeat purchase, customer churn and coupon redemption."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions import goods
from patronmart.functions.coupons import campaign_kind
from patronmart.functions.dates import month_end, month_start
from patronmart.models.learning import (
    age_features,
    customer_profile_features,
    damped,
    with_features,
    with_probability,
)
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import customer_date_window, purchase_days
from patronmart.plans.lines import customer_lines, lines_with_goods
from patronmart.rules import SKINCARE_ACTIVE_DAYS, YEAR_DAYS
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import Source, open_tables


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Predict a repeat purchase within `within_days` from first-purchase and profile features.

    Scores customers acquired in the last twelve calendar months and trains on those acquired at
    least a quarter earlier. The `repeated` label is null until the outcome window has closed.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    flags = {
        "trial": goods.is_trial(),
        "skincare": goods.is_skincare(),
        "makeup": goods.is_makeup(),
        "full_size": goods.is_full_size(),
        "subscription_goods": goods.is_subscription(),
        "subscribed": F.isnotnull("regular_sales"),
        "with_coupon": F.isnotnull("coupon_event"),
    }
    days = purchase_days(
        customer_lines(tables.order_lines, as_of).join(
            tables.goods_work, "goods", "left"
        ),
        F.count("*").alias("lines"),
        F.sum("value").alias("value"),
        # A numeric min keeps this a hash aggregation; a string min would force a sort aggregation.
        F.min(F.hash("source")).cast("string").alias("source"),
        *[F.max(flag).alias(name) for name, flag in flags.items()],
    )
    first_day = F.col("order_date")
    gap = F.datediff(F.lead("order_date").over(customer_date_window()), first_day)
    has_label = first_day <= as_of - timedelta(days=within_days)
    first_purchases = checkpoint(
        days.withColumn(
            "repeated", F.when(has_label, F.isnotnull(gap) & (gap <= within_days))
        )
        .filter(F.col("order_rank") == 1)
        .join(customer_profile_features(tables.customers), "customer", "left")
    )
    numeric_cols = [
        *map(F.col, [*flags, "reachable"]),
        damped("lines"),
        damped("value"),
    ]
    return with_probability(
        with_features(
            first_purchases,
            numeric_cols + age_features("order_date"),
            ["source", "skin_type"],
        ),
        "repeated",
        learn=has_label & (first_day < month_start(as_of, -14)),
        score=first_day >= month_start(as_of, -11),
    ).select("customer", first_day.alias("first_order_date"), "probability", "repeated")


def skincare_lapse_model(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    learning_periods: int = 3,
) -> DataFrame:
    """Predict which active skincare customers will get no skincare shipment for 120 days.

    Scores customer snapshots taken 120 days before `as_of`, the latest cutoff with a known outcome.
    Trains on all customers at the preceding `learning_periods` cutoffs, spaced 120 days apart,
    whose outcomes were all known by the scoring cutoff. Older cutoffs are excluded from training.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    window_days = SKINCARE_ACTIVE_DAYS
    cutoffs = [
        as_of - timedelta(days=window_days * n) for n in range(1, learning_periods + 2)
    ]
    shipments = (
        lines_with_goods(tables, as_of)
        .filter(F.col("ship_date") <= as_of)
        .groupBy("customer", "ship_date")
        .agg(
            F.max(goods.is_skincare()).alias("skincare"),
            F.max(goods.is_skincare() & ~goods.is_trial()).alias("beyond_trial"),
            F.max(goods.is_makeup()).alias("makeup"),
            F.max(F.isnotnull("regular_sales")).alias("subscribed"),
        )
    )
    days_ago = F.datediff("cutoff", "ship_date")
    skincare = F.col("skincare")
    is_past = days_ago >= 0
    is_recent = days_ago.between(0, window_days)
    count_conditions = {
        "ship_days": is_past,
        "skincare_days": is_past & skincare,
        "makeup_days": is_past & F.col("makeup"),
        "beyond_trial_days": is_past & F.col("beyond_trial"),
        "year_days": days_ago.between(0, YEAR_DAYS) & skincare,
        "recent_days": is_recent & skincare,
        "recent_deliveries": is_recent & F.col("subscribed"),
        "latest_deliveries": days_ago.between(0, window_days // 2)
        & F.col("subscribed"),
    }
    snapshots = checkpoint(
        shipments.join(customer_profile_features(tables.customers), "customer")
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("customer", "cutoff", "birth", "skin_type")
        .agg(
            F.min(F.when(is_recent & skincare, days_ago)).alias(
                "days_from_last_skincare"
            ),
            F.max(days_ago).alias("tenure"),
            (F.count_if(days_ago.between(-window_days, -1) & skincare) == 0).alias(
                "lapsed"
            ),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .filter(F.isnotnull("days_from_last_skincare"))
    )
    numeric_cols = [
        F.col("days_from_last_skincare"),
        *map(damped, ["tenure", *count_conditions]),
    ]
    return with_probability(
        with_features(snapshots, numeric_cols + age_features("cutoff"), ["skin_type"]),
        "lapsed",
        learn=F.col("cutoff") < cutoffs[0],
        score=F.col("cutoff") == cutoffs[0],
    ).select("customer", "days_from_last_skincare", "probability", "lapsed")


def _prior_purchase_history(offer_starts: DataFrame, lines: DataFrame) -> DataFrame:
    """For each distinct (customer, s_dt), what the customer had bought before that day.

    Starting days are merged into the purchase days, ahead of a purchase on the same day, and read
    off running totals. No offer is joined to a purchase.
    """
    days = lines.groupBy("customer", "order_date").agg(
        F.max(F.isnotnull("coupon_event")).alias("with_coupon")
    )
    window = Window.partitionBy("customer").orderBy(
        F.coalesce("s_dt", "order_date"), "order_date"
    )
    coupon_day = F.when(F.col("with_coupon"), F.col("order_date"))

    def days_since(date_agg: Column) -> Column:
        return F.datediff("s_dt", date_agg.over(window))

    return (
        offer_starts.unionByName(days, allowMissingColumns=True)
        .select(
            "customer",
            "s_dt",
            F.count("order_date").over(window).alias("purchase_days"),
            F.count(coupon_day).over(window).alias("coupon_days"),
            days_since(F.max("order_date")).alias("recency"),
            days_since(F.min("order_date")).alias("tenure"),
        )
        .filter(F.isnotnull("s_dt"))
    )


def coupon_use_model(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Predict coupon redemption from the campaign and the customer's prior purchases.

    Scores offers that started four to eight months before `as_of`, since those have ended.
    Trains on offers that started at least a quarter before the scoring period.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    offer_keys = ["coupon", "customer", "coupon_event", "s_dt"]
    join_keys = ["customer", "s_dt"]
    train_filter = F.col("s_dt") < month_start(as_of, -11)
    score_filter = F.col("s_dt").between(month_start(as_of, -8), month_end(as_of, -4))
    issued = tables.coupons.dropna(subset=offer_keys).filter(
        train_filter | score_filter
    )
    history = _prior_purchase_history(
        issued.select(join_keys).distinct(), customer_lines(tables.order_lines, as_of)
    )
    offers = issued.groupBy(offer_keys).agg((F.count_if("used") > 0).alias("was_used"))
    offers = checkpoint(skew_safe_join(offers, history, join_keys)).withColumn(
        "campaign", campaign_kind()
    )
    numeric_cols = [
        *map(damped, ["purchase_days", "coupon_days", "recency", "tenure"]),
        F.col("recency"),
        F.col("purchase_days") == 0,
        F.try_divide("coupon_days", "purchase_days"),
    ]
    examples = with_features(offers, numeric_cols, ["campaign"])
    scored = with_probability(examples, "was_used", train_filter, score_filter)
    return scored.select(*offer_keys, "probability", "was_used")
