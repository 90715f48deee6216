"""Incremental purchases from coupons, estimated by stratified comparison of customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.coupons import campaign_kind
from patronmart.functions.dates import month_of, month_start
from patronmart.functions.text import is_non_empty
from patronmart.operators.intervals import covers
from patronmart.plans.days import collect_order_dates
from patronmart.plans.lines import customer_lines
from patronmart.plans.wallet import coupon_validity_intervals
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import ShopTables, Source, open_tables

# Inclusive upper bounds for recency (days since last purchase) and frequency (prior purchase days).
RECENCY_BANDS = (7, 30, 60, 120, 240, 365)
FREQUENCY_BANDS = (0, 1, 2, 3, 6, 12)

STRATUM_COLUMNS = ["quarter", "recency_band", "frequency_band", "reachable"]

# Reasons for excluding a coupon from the estimate, in order of precedence.
EXCLUSION_REASONS = (
    "undated",
    "too_recent",
    "unknown_holder",
    "repeated",
    "no_history",
    "already_holding",
    "no_comparison",
)


def _band_index(value: Column, upper_bounds: tuple[int, ...]) -> Column:
    return sum((value > bound).cast("int") for bound in upper_bounds)


def _prior_purchase_dates() -> Column:
    return F.filter("dates", lambda dt: dt < F.col("day"))


def _count_purchase_days_within(days: Column | int) -> Column:
    return F.size(
        F.filter("dates", lambda dt: F.datediff(dt, "day").between(0, days - 1))
    )


def _build_observations(
    tables: ShopTables, as_of: date, horizon_days: int
) -> DataFrame:
    """Build dated observations of known customers, with their strata and subsequent purchases.

    `campaign` is the kind of coupon that started on that date, and `rows` is its source row count.
    Control observations have a null `campaign` and fall on the first of each month. Their
    follow-up period (`watched`) is censored when a coupon starts.
    """
    cutoff_date = as_of - timedelta(days=horizon_days - 1)
    # A customer has at most one period per campaign kind and start date.
    period = F.struct("campaign", "start_date", "end_date", "rows")
    coupon_periods = (
        coupon_validity_intervals(tables.coupons)
        .groupBy("customer", campaign_kind().alias("campaign"), "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("rows"))
        .groupBy("customer")
        .agg(F.collect_list(period).alias("periods"))
    )
    customers = (
        tables.customers.groupBy("customer")
        .agg((F.count_if(is_non_empty("line_id")) > 0).alias("reachable"))
        .join(
            collect_order_dates(customer_lines(tables.order_lines, as_of)),
            "customer",
            "left",
        )
        .join(coupon_periods, "customer", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("dates", "periods")}
        )
    )

    def make_observation(campaign: Column, day: Column, row_count: Column) -> Column:
        campaign_col = campaign.cast("string").alias("campaign")
        return F.struct(
            campaign_col, day.alias("day"), row_count.cast("long").alias("rows")
        )

    last_month = F.lit(month_start(cutoff_date))
    first_month = F.least(month_of(F.array_min("dates")), last_month)
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    observations = F.concat(
        F.transform(
            "periods", lambda p: make_observation(p.campaign, p.start_date, p.rows)
        ),
        F.transform(
            months, lambda month: make_observation(F.lit(None), month, F.lit(0))
        ),
    )
    day = F.col("day")
    prior_dates = _prior_purchase_dates()
    is_control = F.isnull("campaign")
    start_offsets = F.transform(
        "periods.start_date", lambda start: F.datediff(start, day)
    )
    days_to_coupon = F.when(
        is_control, F.array_min(F.filter(start_offsets, lambda days: days > 0))
    )
    has_coupon = covers(
        "periods", F.when(is_control, day).otherwise(F.date_sub(day, 1))
    )
    exclusion = F.when(F.size(prior_dates) == 0, "no_history").when(
        has_coupon, "already_holding"
    )
    return (
        customers.select("*", F.inline(observations))
        .filter(day <= cutoff_date)
        .withColumn("watched", F.least(days_to_coupon, F.lit(horizon_days)))
        .select(
            "campaign",
            "rows",
            exclusion.alias("exclusion"),
            F.trunc(day, "quarter").alias("quarter"),
            _band_index(F.datediff(day, F.array_max(prior_dates)), RECENCY_BANDS).alias(
                "recency_band"
            ),
            _band_index(F.size(prior_dates), FREQUENCY_BANDS).alias("frequency_band"),
            "reachable",
            (F.col("watched") / horizon_days).alias("exposure"),
            _count_purchase_days_within(F.col("watched")).alias("purchases"),
        )
    )


def coupon_uplift(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Estimate incremental purchase days in a coupon's first month, per campaign kind.

    Coupon recipients are compared with controls in the same stratum (quarter, recency, frequency
    and reachability). The baseline is the controls' purchase rate while they held no coupon.
    `uplift` is the mean difference over the `matched` coupons. Every other `issued` row is counted
    under one of the `EXCLUSION_REASONS`. Coupons are not randomly assigned, so the estimate is
    subject to residual confounding; see `holdout_uplift`.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    purchases = F.col("purchases")
    exposure = F.col("exposure")
    strata = checkpoint(
        _build_observations(tables, as_of, horizon_days)
        .groupBy("campaign", "exclusion", *STRATUM_COLUMNS)
        .agg(
            F.count("*").alias("size"),
            F.sum("rows").alias("rows"),
            F.avg(purchases).alias("mean"),
            F.var_pop(purchases).alias("variance"),
            F.avg(exposure).alias("exposure"),
            F.var_pop(exposure).alias("exposure_variance"),
            F.covar_pop(purchases, exposure).alias("covariance"),
        )
    )
    rate = F.col("mean") / exposure
    resid_var = (
        strata.variance
        - 2 * rate * strata.covariance
        + rate**2 * strata.exposure_variance
    )
    baselines = strata.filter(F.isnull("campaign") & F.isnull("exclusion")).select(
        *STRATUM_COLUMNS,
        rate.alias("baseline"),
        (F.abs(resid_var) / F.col("size") / exposure**2).alias("baseline_noise"),
    )
    exclusion = F.coalesce("exclusion", F.when(F.isnull("baseline"), "no_comparison"))
    weight = F.when(exclusion.isNull(), F.col("size").cast("double"))
    matched_count = F.sum(weight)
    uplift = F.col("mean") - F.col("baseline")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(weight * metric) / matched_count

    # Many strata contain a single coupon, so uplift variance is computed over the whole campaign.
    uplift_var = (
        weighted_mean(F.col("variance") + uplift**2) - weighted_mean(uplift) ** 2
    )
    sampling_var = (
        F.abs(uplift_var) + weighted_mean(weight * F.col("baseline_noise"))
    ) / matched_count
    metrics = {
        "purchases_with": weighted_mean(F.col("mean")),
        "purchases_without": weighted_mean(F.col("baseline")),
        "uplift": weighted_mean(uplift),
        "standard_error": F.sqrt(sampling_var),
        "extra_purchases": F.sum(weight * uplift),
    }
    estimates = (
        strata.join(baselines, STRATUM_COLUMNS, "left")
        .groupBy("campaign")
        .agg(
            matched_count.cast("long").alias("matched"),
            F.sum("rows").alias("observed"),
            F.sum(F.col("rows") - F.col("size")).alias("repeated"),
            *[
                F.sum(F.when(exclusion == reason, F.col("size"))).alias(reason)
                for reason in EXCLUSION_REASONS[-3:]
            ],
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    return (
        _count_issued_coupons(tables.coupons, as_of - timedelta(days=horizon_days - 1))
        .join(estimates, "campaign", "left")
        .withColumn("unknown_holder", F.col("assessable") - F.zeroifnull("observed"))
        .select("campaign", "issued", "matched", *EXCLUSION_REASONS, *metrics)
        .fillna(0, ["matched", *EXCLUSION_REASONS])
    )


def _count_issued_coupons(coupons: DataFrame, cutoff_date: date) -> DataFrame:
    has_valid_dates = F.coalesce(F.col("s_dt") <= F.col("expires_dt"), F.lit(False))
    return (
        coupons.filter(F.isnotnull("coupon_event"))
        .groupBy(campaign_kind().alias("campaign"))
        .agg(
            F.count("*").alias("issued"),
            F.count_if(~has_valid_dates).alias("undated"),
            F.count_if(has_valid_dates & (F.col("s_dt") > cutoff_date)).alias(
                "too_recent"
            ),
            F.count_if(has_valid_dates & (F.col("s_dt") <= cutoff_date)).alias(
                "assessable"
            ),
        )
    )


def holdout_uplift(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Measure uplift per campaign kind against its holdout control groups.

    A customer counts once per campaign, from their earliest start date. Holdout customers who
    received the coupon anyway count as holders. The groups differ in composition, so they are
    stratified by frequency (prior purchase days) and recency (days since the last purchase, or
    since registration). `uplift` is the incremental purchase days per `matched` holder. The other
    `holders` are `unassessed` (missing start date or incomplete horizon) or have no control in
    their stratum.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    keys = ["customer", "coupon_event"]
    day = F.col("day")
    is_treated = F.col("holds")
    holders = tables.coupons.select(*keys, "s_dt", F.lit(True).alias("holds"))
    controls = tables.table("coupon_holdouts").select(*keys, "s_dt", F.lit(False))
    start = F.when(
        F.max(is_treated), F.min(F.when(is_treated, F.col("s_dt")))
    ).otherwise(F.min("s_dt"))
    signup_dt = F.min("registered_dt").alias("signed_up")
    last_activity = F.coalesce(F.array_max(_prior_purchase_dates()), "signed_up")
    has_full_horizon = day <= as_of - timedelta(days=horizon_days - 1)
    purchases = F.when(has_full_horizon, _count_purchase_days_within(horizon_days))

    def summarize_purchases(in_group: Column) -> Column:
        values = F.when(in_group, F.col("purchases"))
        aggregations = {"n": F.count, "mean": F.avg, "variance": F.var_pop}
        return F.struct(
            *(agg_fn(values).alias(name) for name, agg_fn in aggregations.items())
        )

    strata = (
        holders.union(controls)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max(is_treated).alias("holds"), start.alias("day"))
        .join(
            collect_order_dates(customer_lines(tables.order_lines, as_of)),
            "customer",
            "left",
        )
        .join(
            tables.table("registrations").groupBy("customer").agg(signup_dt),
            "customer",
            "left",
        )
        .withColumn("dates", F.coalesce("dates", F.array()))
        .withColumn("purchases", purchases)
        .groupBy(
            campaign_kind().alias("campaign"),
            _band_index(F.datediff(day, last_activity), RECENCY_BANDS).alias(
                "recency_band"
            ),
            _band_index(F.size(_prior_purchase_dates()), FREQUENCY_BANDS).alias(
                "frequency_band"
            ),
        )
        .agg(
            F.count_if(is_treated).alias("holders"),
            summarize_purchases(is_treated).alias("held"),
            summarize_purchases(~is_treated).alias("withheld"),
        )
    )
    treated = F.col("held")
    control = F.col("withheld")
    weight = F.when((treated.n > 0) & (control.n > 0), treated.n.cast("double"))
    variance_sum = F.sum(
        weight * (treated.variance + F.try_divide(weight * control.variance, control.n))
    )
    return strata.groupBy("campaign").agg(
        F.sum("holders").alias("holders"),
        F.sum(F.col("holders") - treated.n).alias("unassessed"),
        F.sum(F.when(weight.isNull(), treated.n).otherwise(0)).alias("no_control"),
        F.zeroifnull(F.sum(weight)).cast("long").alias("matched"),
        F.sum(F.when(weight.isNull(), 0).otherwise(control.n)).alias("controls"),
        (F.sum(weight * (treated.mean - control.mean)) / F.sum(weight)).alias("uplift"),
        (F.sqrt(variance_sum) / F.sum(weight)).alias("standard_error"),
    )
