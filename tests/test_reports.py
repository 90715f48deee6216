"""Test reports on small datasets that exercise ties and date boundaries."""

from datetime import date

import pytest

from patronmart.functions.dates import last_month_ends
from patronmart.lifecycle.activity import skincare_activity_spells
from patronmart.lifecycle.ranks import rank_projection
from patronmart.lifecycle.spend import rfm_scores, spend_deciles, trailing_year_spend
from patronmart.products.repurchase import replenishment_due
from patronmart.quality.duplicates import customer_identity_groups
from patronmart.sales.fulfilment import shipping_backlog
from patronmart.sales.monthly import new_repeat_returning_sales
from patronmart.sales.subscriptions import subscription_survival
from tests.comparison import assert_same_rows
from tests.shops import day, line


@pytest.mark.parametrize(
    ("buyers", "sizes"),
    [(3, {1: 1, 4: 1, 7: 1}), (25, {n: 2 + n % 2 for n in range(1, 11)})],
)
def test_spend_deciles_split_ties_and_omit_empty_deciles(spark, shop, buyers, sizes):
    source_dir = shop(
        order_lines=[line(day(0), customer=str(n)) for n in range(buyers)]
    )
    assert (
        dict(
            spend_deciles(spark, source_dir)
            .select("decile", "customer_count")
            .collect()
        )
        == sizes
    )


def test_cumulative_share_is_null_when_total_sales_are_zero(spark, shop):
    source_dir = shop(order_lines=[line(day(0)), line(day(0), customer="B", qty=-1)])
    assert [
        row.cumulative_share for row in spend_deciles(spark, source_dir).collect()
    ] == [None, None]


def test_rfm_ties_are_scored_by_minimum_rank(spark, shop):
    quantities = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 3}
    source_dir = shop(
        order_lines=[line(day(0), customer=c, qty=n) for c, n in quantities.items()]
    )
    scores_df = (
        rfm_scores(spark, source_dir)
        .orderBy("customer")
        .select("r_score", "f_score", "m_score")
    )
    assert scores_df.collect() == [(1, 1, 1)] * 3 + [(1, 1, 4), (1, 1, 5)]


def test_trailing_year_excludes_purchases_older_than_365_days(spark, shop):
    rows = [line("2017-01-01", goods="x"), line("2018-01-01"), line("2018-01-02")]
    trailing_spend_df = trailing_year_spend(spark, shop(order_lines=rows)).orderBy(
        "order_date"
    )
    assert [row[3:] for row in trailing_spend_df.collect()] == [
        (110, 1, 1, None),
        (220, 2, 2, 365),
        (220, 2, 1, 1),
    ]


def test_shipment_gap_over_121_days_starts_new_activity_spell(spark, shop):
    source_dir = shop(
        order_lines=[line(day(-300), ship_dt=day(n)) for n in (-243, -122, 0, 1)],
        goods_work=[{"goods": "G", "product_kbn": "スキンケア本品"}],
    )
    assert_same_rows(
        skincare_activity_spells(spark, source_dir).collect(),
        [("A", 1, day(-243), day(-2), 2, None), ("A", 2, day(0), day(120), 1, 1)],
    )


def test_backlog_counts_order_once_while_any_line_is_open(spark, shop):
    rows = [
        line(day(-9), order_id="W", ship_dt=day(-2)),
        line(day(-3), order_id="W", ship_dt=day(-1)),
        line(day(-1), ship_dt=day(-1)),
        line(day(0), order_id=None),
    ]
    assert_same_rows(
        shipping_backlog(spark, shop(order_lines=rows), since=day(-3)).collect(),
        [
            (day(-3), 2, 1, 200),
            (day(-2), 1, 1, 100),
            (day(-1), 0, 0, 0),
            (day(0), 1, 0, 100),
        ],
    )


def test_buyer_is_classified_as_returning_after_gap_over_twelve_months(spark, shop):
    source_dir = shop(
        order_lines=[
            line(order_dt) for order_dt in ("2017-01-01", "2018-01-31", "2019-02-01")
        ]
    )
    monthly_sales_df = new_repeat_returning_sales(spark, source_dir).orderBy(
        "order_month"
    )
    assert [row.buyer_kind for row in monthly_sales_df.collect()] == [
        "new",
        "repeat",
        "returning",
    ]


def test_active_subscription_does_not_count_as_churned(spark, shop):
    deliveries = {"ended": [-121], "running": [-120], "longer": [-200, -150]}
    source_dir = shop(
        order_lines=[
            line(day(n), regular_sales=r)
            for r, offsets in deliveries.items()
            for n in offsets
        ],
        regulars=[{"regular_sales": r, "create_dt": "2019-08-01"} for r in deliveries],
    )
    assert_same_rows(
        subscription_survival(spark, source_dir).drop("cohort_quarter").collect(),
        [(1, 3, 1, 2 / 3), (2, 1, 1, 0.0)],
    )


def test_replenishment_is_due_after_lower_median_gap_unless_future_order_exists(
    spark, shop
):
    rows = [
        line(day(n), goods=code) for n in (-90, -70, -10) for code in ("G", "booked")
    ]
    source_dir = shop(order_lines=[*rows, line(day(40), goods="booked")])
    assert replenishment_due(spark, source_dir).collect() == [
        ("A", "G", 3, day(-10), 20, day(10))
    ]


def test_state_without_outgoing_transitions_retains_its_customers(spark, shop):
    projection_df = rank_projection(spark, shop(order_lines=[line("2020-02-10")]))
    nonzero_rows = projection_df.filter("expected_customers > 0").collect()
    assert nonzero_rows == [
        (months_ahead, "F1", True, 1.0) for months_ahead in range(13)
    ]


def test_identity_groups_link_transitively_but_not_on_blanks_or_across_fields(
    spark, shop
):
    ids = {
        "A": ("g", ""),
        "B": ("g", "m"),
        "C": (None, "m"),
        "D": ("m", ""),
        "E": (None, None),
    }
    source_dir = shop(
        customers=[
            {"customer": c, "guid": guid, "line_id": line_id}
            for c, (guid, line_id) in ids.items()
        ],
        order_lines=[
            line(day(-1)),
            line(day(-1), customer="C"),
            line(day(0), customer="C"),
        ],
    )
    assert_same_rows(
        customer_identity_groups(spark, source_dir).collect(),
        [(code, "A", 3, 2) for code in "ABC"] + [("D", "D", 1, 0), ("E", "E", 1, 0)],
    )


def test_last_month_ends_is_inclusive_of_as_of_date():
    assert last_month_ends(date(2020, 2, 29), 2) == [
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]
    assert last_month_ends(date(2020, 2, 28), 2) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
    ]
