"""Test reports against hand-calculated results on small datasets."""

from datetime import date
from decimal import Decimal

from patronmart.campaigns.audiences import cross_sell_audience, winback_audience
from patronmart.campaigns.redemption import coupon_redemption
from patronmart.lifecycle.cohorts import cohort_retention_value, trial_conversion
from patronmart.products.journeys import category_transitions, skin_trouble_affinity
from patronmart.quality.validation import validate_sources
from patronmart.sales.fulfilment import cancel_return_rates
from patronmart.sales.monthly import (
    monthly_sales_rollup,
    monthly_tax_split,
    top_goods_by_month,
)
from tests.comparison import assert_same_rows
from tests.shops import coupon, day, line

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def make_customers(codes: str, **fields) -> list[dict]:
    return [{"customer": code, **fields} for code in codes]


def test_rollup_counts_distinct_buyers_and_orders_at_each_level(spark, shop):
    source_dir = shop(
        customers=make_customers("ABB"),
        goods_work=[{"goods": "G"}, {"goods": "H", "product_kbn": "kit"}],
        order_lines=[
            line(JANUARY, order_id="split", ship_dt=JANUARY),
            line(JANUARY, order_id="split", ship_dt=JANUARY, goods="H"),
            line(JANUARY, order_id="split", ship_dt=FEBRUARY),
            line(JANUARY, order_id=None, ship_dt=FEBRUARY, customer="B"),
            line(JANUARY, ship_dt=JANUARY, customer="stranger"),
            line(JANUARY),
        ],
    )
    expected = [(0, JANUARY, None, 100, 1, 1), (0, JANUARY, "kit", 100, 1, 1)]
    expected += [(0, FEBRUARY, None, 300, 1, 2), (1, FEBRUARY, None, 300, 1, 2)]
    expected += [(1, JANUARY, None, 200, 1, 1), (2, None, None, 500, 1, 2)]
    assert_same_rows(monthly_sales_rollup(spark, source_dir).collect(), expected)


def test_tax_split_rounds_per_unit_and_supports_multiple_rates_per_month(spark, shop):
    lines = [line("2019-01-20", price="99.50"), line("2019-01-21", price=100, qty=10)]
    lines += [line("2019-10-01", price="-1.65"), line("2019-10-01", qty=None)]
    assert sorted(monthly_tax_split(spark, shop(order_lines=lines)).collect()) == [
        (date(2019, 1, 1), 0, 1, 99.5, 99.5, 0),
        (date(2019, 1, 1), 8, 1, 1000, 930, 70),
        (date(2019, 10, 1), 10, 1, Decimal("-1.65"), -2, Decimal("0.35")),
    ]


def test_previous_rank_uses_only_prior_month_and_may_be_outside_top_n(spark, shop):
    sales = [(JANUARY, "K", 9), (FEBRUARY, "G", 1), (FEBRUARY, "H", 1), (MARCH, "H", 3)]
    source_dir = shop(
        goods_work=[{"goods": code, "category_medium": "soap"} for code in "GHHK"],
        order_lines=[
            line(order_date, goods=code, qty=qty) for order_date, code, qty in sales
        ]
        + [line("2019-11-01", goods="K")],
    )
    top_goods_df = top_goods_by_month(spark, source_dir, places=1).orderBy(
        "order_month"
    )
    expected = [("K", 100, None), ("K", 900, None), ("G", 100, None), ("H", 300, 2)]
    assert (
        top_goods_df.select("goods", "net_sales", "previous_place").collect()
        == expected
    )


def test_order_is_void_only_if_all_lines_are_cancelled_or_returned(spark, shop):
    lines = [
        line(MARCH, order_id="void", cancel_dt=MARCH, return_dt=MARCH),
        line(MARCH, order_id="void", return_dt=day(30)),
        line(MARCH, order_id="rebooked", cancel_dt=MARCH),
        line(day(5), order_id="rebooked"),
        line(MARCH, order_id=None),
    ]
    rates_df = cancel_return_rates(spark, shop(order_lines=lines))
    columns = "line_count cancelled returned lost_share order_count void_orders".split()
    assert rates_df.select(columns).collect() == [(4, 2, 1, 0.75, 2, 1)]


def test_line_redeems_all_matching_coupons_without_double_counting_sales(spark, shop):
    event = {"coupon_event": "SEASON202003"}
    source_dir = shop(
        coupons=[coupon(code, day(-5), s_dt=day(-9)) for code in "aab"]
        + [coupon("c", day(-1), s_dt=day(-3), used=True), coupon("d", day(0))],
        order_lines=[line(day(n), **event) for n in (-10, -9, -5, -4)]
        + [line(day(-2))],
    )
    columns = "issued marked_used redeemed order_count net_sales".split()
    assert coupon_redemption(spark, source_dir).select(columns).collect() == [
        (4, 1, 2, 2, 200)
    ]


def test_trial_conversion_window_covers_days_1_through_90(spark, shop):
    follow_ups = [("A", 0, "G"), ("B", 1, "G"), ("C", 90, "S"), ("D", 91, "G")]
    source_dir = shop(
        customers=make_customers("ABCD"),
        goods_work=[
            {"goods": "T", "category_medium": "メイクトライアル"},
            {"goods": "G", "product_kbn": "メイク本品"},
            {"goods": "S", "regular_flg": "1"},
        ],
        order_lines=[
            line(day(-105), customer=c, goods="T", ship_dt=day(-100)) for c in "ABCD"
        ]
        + [line(day(n - 100), customer=c, goods=goods) for c, n, goods in follow_ups],
    )
    columns = (
        "start_month triers full_size subscribed converted conversion_rate".split()
    )
    expected = [(date(2019, 12, 1), 4, 1, 1, 2, 0.5)]
    assert trial_conversion(spark, source_dir).select(columns).collect() == expected


def test_cumulative_cohort_value_carries_forward_through_month_without_sales(
    spark, shop
):
    lines = [line(JANUARY), line("2020-01-31", customer="B"), line(MARCH, qty=3)]
    columns = (
        "month_no cohort_size buyers net_sales retention value_per_customer".split()
    )
    retention_df = cohort_retention_value(spark, shop(order_lines=lines))
    assert sorted(retention_df.select(columns).collect()) == [
        (0, 2, 2, 200, 1.0, 100.0),
        (1, 2, 0, 0, 0.0, 100.0),
        (2, 2, 1, 300, 0.5, 250.0),
    ]


def test_purchase_day_with_null_product_type_breaks_transition_chain(spark, shop):
    purchases = [(-4, "X"), (-4, "X"), (-3, "X"), (-3, "Y"), (-2, "G"), (-1, "Y")]
    source_dir = shop(
        goods_work=[
            {"goods": "G"},
            *({"goods": code, "product_kbn": code} for code in "XY"),
        ],
        order_lines=[line(day(n), goods=code) for n, code in purchases],
    )
    transitions_df = category_transitions(spark, source_dir).select(
        "from_type", "to_type", "moves", "share"
    )
    assert sorted(transitions_df.collect()) == [("X", "X", 1, 0.5), ("X", "Y", 1, 0.5)]


def test_affinity_counts_only_customers_with_skin_concern_and_product_line(spark, shop):
    skin_concerns = [("A", "dry, spots,,dry"), ("B", "dry"), ("C", " "), ("D", "spots")]
    source_dir = shop(
        customers=[
            {"customer": code, "skin_trouble": text} for code, text in skin_concerns
        ],
        goods_work=[{"goods": code, "category_line": code} for code in "XY"],
        order_lines=[
            line(day(0), customer=code, goods=goods)
            for code, goods in zip("ABC", "XYX")
        ],
    )
    affinity_df = skin_trouble_affinity(spark, source_dir).select(
        "trouble", "category_line", "share", "lift"
    )
    expected = [("dry", "X", 0.5, 1), ("dry", "Y", 0.5, 1), ("spots", "X", 1, 2)]
    assert sorted(affinity_df.collect()) == expected


def test_winback_starts_on_day_121_and_excludes_customers_with_future_orders(
    spark, shop
):
    recency_days = dict(zip("ABCDEF", (121, 365, 120, 366, 200, 200)))
    source_dir = shop(
        customers=make_customers("ABCDE", line_id="m")
        + make_customers("F", line_id=""),
        goods_work=[{"goods": "G", "product_kbn": "スキンケア本品"}],
        order_lines=[
            line(day(-400), customer=code, ship_dt=day(-n))
            for code, n in recency_days.items()
        ]
        + [line(day(1), customer="E", goods="fee")],
        coupons=[coupon("spent", day(1), used=True), coupon("open", day(2))],
    )
    columns = ["customer", "days_from_last_skincare", "coupon_expires_dt"]
    actual = winback_audience(spark, source_dir).select(columns).collect()
    assert sorted(actual) == [("A", 121, day(2)), ("B", 365, None)]


def test_cross_sell_offers_serum_with_most_buyers_after_two_lotion_orders(spark, shop):
    product_names = {"L": "薬用ローション", "R": "セラム", "S": "夜のセラム"}
    purchases = ["AL", "AL", "BL", "BL", "BS", "CS", "CR", "CR", "CR"]
    source_dir = shop(
        customers=make_customers("ABCD"),
        goods_work=[
            {"goods": c, "product_name": product_names[c], "category_line": "x"}
            for c in product_names
        ],
        order_lines=[
            line(day(-n), customer=c, goods=g) for n, (c, g) in enumerate(purchases)
        ]
        + [line(day(0), customer="D", goods="L", order_id="one") for _ in range(2)],
    )
    columns = ["customer", "lotion_orders", "last_lotion_date", "offer_goods"]
    assert cross_sell_audience(spark, source_dir).select(columns).collect() == [
        ("A", 2, day(0), "S")
    ]


def test_source_validation_counts_violations_per_rule(spark, shop):
    source_dir = shop(
        customers=make_customers("AAA"),
        regulars=[{"regular_sales": "R"}],
        coupons=[coupon("k", None), coupon("k", day(0), s_dt=day(1), customer="a")],
        order_lines=[
            line("2020-03-02 12:00", ship_dt="2020-03-02 08:00", regular_sales="R"),
            line(
                "2020-03-02", ship_dt="2020-03-01", regular_sales="lost", customer=None
            ),
            line(None, ship_dt="2020-03-01", customer="A ", qty=None),
        ],
    )
    violations = dict(
        validate_sources(spark, source_dir).select("rule_name", "bad_rows").collect()
    )
    expected_overrides = {"repeated_customer": 2, "unknown_customer": 2}
    expected_overrides |= {"repeated_goods": 0, "unknown_goods": 0}
    assert (
        len(violations) == 13
        and violations == dict.fromkeys(violations, 1) | expected_overrides
    )
