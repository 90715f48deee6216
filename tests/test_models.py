"""Test models for holdout accuracy, data leakage, and handling of edge-case input."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronmart import ShopTables
from patronmart.models.clusters import FEATURES, customer_clusters
from patronmart.models.lifetime_value import ltv_forecast
from patronmart.models.propensity import (
    coupon_use_model,
    repeat_purchase_model,
    skincare_lapse_model,
)
from patronmart.models.recommendations import goods_recommendations
from patronmart.sources.tables import MART_SOURCES
from tests.comparison import assert_same_rows, query
from tests.shops import line

LINES_WITH_FIRST_ORDER_SQL = (
    "(SELECT *, min(order_date) OVER (PARTITION BY customer) AS joined FROM bought)"
)

# Maps each model to its prediction column and the reference SQL for all its other columns.
MODEL_EXPECTATIONS = {
    repeat_purchase_model: (
        "probability",
        f"""SELECT customer, joined,
            if(joined <= '2019-12-16', bool_or(order_date - joined BETWEEN 1 AND 90), NULL)
        FROM {LINES_WITH_FIRST_ORDER_SQL} WHERE joined >= '2019-04-01' GROUP BY customer, joined""",
    ),
    skincare_lapse_model: (
        "probability",
        """SELECT customer, min(age) FILTER (age >= 0) AS idle, NOT bool_or(age BETWEEN -120 AND -1)
        FROM (SELECT *, DATE '2019-11-16' - ship_date AS age FROM mart_lines)
        WHERE contains(product_kbn, 'スキンケア') GROUP BY customer HAVING idle <= 120""",
    ),
    coupon_use_model: (
        "probability",
        """SELECT coupon, customer, coupon_event, s_dt, bool_or(used IS true) FROM coupons
        WHERE customer || coupon_event IS NOT NULL AND s_dt BETWEEN '2019-07-01' AND '2019-11-30'
        GROUP BY ALL""",
    ),
    ltv_forecast: (
        "forecast",
        f"""SELECT customer, joined, coalesce(sum(value) FILTER (order_date <= joined + 90), 0),
            if(joined > '2019-03-16', NULL,
                coalesce(sum(value) FILTER (order_date <= joined + 365), 0))
        FROM {LINES_WITH_FIRST_ORDER_SQL} WHERE joined BETWEEN '2018-07-01' AND '2019-12-16' GROUP BY customer, joined""",
    ),
    customer_clusters: (
        "segment",
        """SELECT customer,
            count(*) FILTER (contains(product_kbn, 'スキンケア')) / count(*),
            count(*) FILTER (contains(product_kbn, 'メイク')) / count(*),
            count(*) FILTER (contains(category_medium, 'トライアル')) / count(*),
            count(*) FILTER (regular_flg = '1') / count(*),
            least(max(order_rank), 4) / 4
        FROM mart_lines GROUP BY customer""",
    ),
}


def run_and_validate_model(spark, job, source_dir: str) -> pd.DataFrame:
    """Run a model, assert it matches the reference SQL with finite predictions, and return the result."""
    prediction_col, reference_sql = MODEL_EXPECTATIONS[job]
    result_df = job(spark, source_dir)
    rows = [row.asDict() for row in result_df.collect()]
    actual_rows = [
        [value for name, value in row.items() if name != prediction_col] for row in rows
    ]
    assert_same_rows(actual_rows, query(source_dir, reference_sql))
    assert all(math.isfinite(row[prediction_col]) for row in rows)
    return pd.DataFrame(rows, columns=result_df.columns)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("job", "outcome", "least_area", "most_bias"),
    [
        (repeat_purchase_model, "repeated", 0.58, 0.05),
        (skincare_lapse_model, "lapsed", 0.70, 0.08),
        (coupon_use_model, "was_used", 0.80, 0.08),
    ],
)
def test_probabilities_meet_auc_and_calibration_thresholds(
    spark, large, job, outcome, least_area, most_bias
):
    scored_pdf = run_and_validate_model(spark, job, large)
    assert scored_pdf.probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset=[outcome])
    labels = labeled_pdf[outcome].astype(bool)
    assert len(labeled_pdf) >= 2000
    assert area_under_roc(labeled_pdf.probability, labels) >= least_area
    assert abs(labeled_pdf.probability.mean() - labels.mean()) <= most_bias


def test_ltv_forecast_approximates_actual_total_and_beats_mean_baseline(spark, large):
    labeled_pdf = run_and_validate_model(spark, ltv_forecast, large).dropna()
    early_value = labeled_pdf.early_value.astype(float)
    year_value = labeled_pdf.year_value.astype(float)
    [(mean_later_value,)] = query(
        large,
        f"""SELECT sum(value) FILTER (order_date - joined BETWEEN 91 AND 365)
            / count(DISTINCT customer)
        FROM {LINES_WITH_FIRST_ORDER_SQL} WHERE joined <= '2018-06-30'""",
    )
    assert labeled_pdf.forecast.sum() == pytest.approx(year_value.sum(), rel=0.2)
    assert (labeled_pdf.forecast - year_value).abs().mean() <= 0.85 * (
        early_value + mean_later_value - year_value
    ).abs().mean()


def test_clusters_are_compact_and_non_empty(spark, large):
    customers_pdf = run_and_validate_model(spark, customer_clusters, large)
    points = customers_pdf[FEATURES].to_numpy()
    segments = customers_pdf.segment.to_numpy()
    centroids = customers_pdf.groupby("segment")[FEATURES].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == set(range(6))
    assert customers_pdf.groupby(FEATURES).segment.nunique().max() == 1
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * points.var(
        axis=0
    ).sum() * len(points)


@pytest.mark.parametrize("tables", ["large", "messy", "empty"])
def test_recommendations_are_complete_and_beat_bestseller_baseline(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    sql_template = """SELECT customer, list(DISTINCT goods)
        FROM bought SEMI JOIN goods_work USING (goods)
        WHERE order_date {} '2019-09-30' GROUP BY customer"""
    train, holdout = (
        dict(query(source_dir, sql_template.format(op))) for op in ("<=", ">")
    )
    buyer_counts = Counter(code for purchased in train.values() for code in purchased)
    bestsellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    recommendations = {customer: [] for customer in train}
    for row in sorted(goods_recommendations(spark, source_dir).collect()):
        recommendations[row.customer].append(row)

    hits = baseline_hits = 0
    for customer, purchased in train.items():
        baseline_goods = [
            code for code in bestsellers[: len(purchased) + 10] if code not in purchased
        ][:10]
        recommended_goods = {r.goods for r in recommendations[customer]}
        scores = [r.score for r in recommendations[customer]]
        assert [row.place for row in recommendations[customer]] == list(
            range(1, len(baseline_goods) + 1)
        )
        assert (
            len(recommended_goods - set(purchased)) == len(baseline_goods)
            and recommended_goods <= buyer_counts.keys()
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += not recommended_goods.isdisjoint(holdout.get(customer, ()))
        baseline_hits += not set(baseline_goods).isdisjoint(holdout.get(customer, ()))
    if tables == "large":
        assert hits >= 1.1 * baseline_hits > 0


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("job", MODEL_EXPECTATIONS)
def test_models_handle_messy_and_empty_tables(spark, request, job, tables):
    run_and_validate_model(spark, job, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "job", [repeat_purchase_model, ltv_forecast, customer_clusters]
)
def test_single_customer_is_scored_without_training_data(spark, shop, job):
    assert (
        len(
            run_and_validate_model(
                spark, job, shop(order_lines=[line("2019-08-01", price=None)])
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "unseen_from"),
    [
        (repeat_purchase_model, "order_lines", "order_dt", date(2019, 10, 1)),
        (skincare_lapse_model, "order_lines", "ship_dt", date(2019, 11, 17)),
        (coupon_use_model, "order_lines", "order_dt", date(2019, 11, 30)),
        (coupon_use_model, "coupons", "s_dt", date(2019, 8, 1)),
    ],
)
def test_probabilities_do_not_leak_future_data(
    spark, sample, job, table, column, unseen_from
):
    def predict_probabilities(source_dfs: dict) -> dict:
        result_df = job(spark, ShopTables.from_frames(**source_dfs))
        return {row[:-2]: row.probability for row in result_df.collect()}

    source_dfs = {
        name: ShopTables.from_folder(spark, sample).table(name) for name in MART_SOURCES
    }
    full_scores = predict_probabilities(source_dfs)
    truncated_scores = predict_probabilities(
        source_dfs | {table: source_dfs[table].where(F.col(column) < unseen_from)}
    )
    assert truncated_scores and truncated_scores == pytest.approx(
        {key: full_scores[key] for key in truncated_scores}, abs=1e-6
    )


def test_ltv_forecast_does_not_leak_orders_after_first_90_days(spark, sample):
    tables = ShopTables.from_folder(spark, sample)
    full_forecast_df = ltv_forecast(spark, tables)
    first_orders_df = full_forecast_df.select("customer", "first_order_date")
    lines_df = tables.order_lines.join(first_orders_df, "customer", "left")
    early_lines_df = lines_df.where(
        F.zeroifnull(F.datediff("order_dt", "first_order_date")) <= 90
    )
    truncated_forecast_df = ltv_forecast(
        spark, tables.replacing(order_lines=early_lines_df)
    )
    forecasts = [
        dict(df.select("customer", "forecast").collect())
        for df in (full_forecast_df, truncated_forecast_df)
    ]
    assert forecasts[0] and forecasts[1] == pytest.approx(forecasts[0])


def test_recommendations_do_not_leak_holdout_data(spark, sample):
    tables = ShopTables.from_folder(spark, sample)
    train_df = tables.order_lines.where(F.col("order_dt") < date(2019, 10, 1))
    result_df = goods_recommendations(spark, tables.replacing(order_lines=train_df))
    assert_same_rows(
        result_df.collect(), goods_recommendations(spark, tables).collect()
    )
