"""Test the order mart's business rules against hand-calculated values."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronmart.functions.money import net_price
from patronmart.marts.order_base import order_base
from patronmart.marts.order_mart import order_customer_mart
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.schemas import SCHEMAS
from patronmart.trace.line_rules import tax_free_prices
from tests.shops import day, line, write_shop

GOODS = {
    "G": {},
    "cream": {"product_kbn": "スキンケア本品", "product_name": "クリーム"},
    "rouge": {
        "product_kbn": "メイク本品",
        "category_medium": "リップ",
        "product_name": "口紅",
    },
    "powder": {"product_kbn": "メイク本品", "category_medium": "仕上げ"},
    "monthly rouge": {
        "product_kbn": "メイク本品",
        "category_medium": "リップ",
        "regular_flg": "1",
    },
    "classless": {"category_medium": "リップ", "regular_flg": "1"},
    "tester": {"product_kbn": "サンプル", "category_medium": "リップ"},
    "trial": {
        "product_kbn": "サンプル",
        "category_medium": "メイクトライアル",
        "regular_flg": "1",
    },
    "blank": {"product_name": ""},
    "wide": {"product_name": "Ｚ"},
    "astral": {"product_name": "𠮷"},
}


def delivery(ship_dt: str, qty: int) -> dict:
    return line(
        day(-20), goods="monthly rouge", regular_sales="R", ship_dt=ship_dt, qty=qty
    )


LINES = {
    "same day": [
        line("2020-01-05 09:00"),
        line("2020-01-05 21:00"),
        line("2020-02-01"),
    ],
    "lost lines": [
        line(day(-9)),
        line(day(-8), cancel_dt=day(-8)),
        line(day(-7), return_dt=day(30)),
        line(None),
    ],
    "overtaken": [
        line("2018-01-01", ship_dt="2019-06-01", price=1),
        line("2018-02-01", ship_dt="2018-02-02", price=10),
        line("2018-03-01", ship_dt="2019-02-02", price=100),
        line("2018-03-01", ship_dt="2019-02-03", price=1000),
    ],
    "booked ahead": [line(day(-3)), line(day(1))],
    "fee only day": [line(day(-30), goods="fee"), line(day(-3))],
    "forward": [
        line(day(-9), ship_dt=day(n), qty=2**k) for k, n in enumerate([-1, 0, 365, 366])
    ],
    "subscriber": [
        delivery("2020-03-01 00:00:00", 1),
        delivery("2020-03-23 11:59:59", 2),
        delivery("2020-03-23 12:00:00", 4),
    ],
    "just active": [
        line(day(-200), goods="cream", ship_dt=day(-120)),
        line(day(-200), goods="rouge", ship_dt=day(-180)),
    ],
    "just lapsed": [
        line(day(-365), goods="cream", ship_dt=day(-121)),
        line(day(-366), goods="rouge", ship_dt=day(-181)),
    ],
    "one order": [
        line(day(-1), goods="rouge", order_id="W", regular=" 2"),
        line(day(-2), goods="powder", order_id="W", regular="1.0"),
        line(day(-3), goods="rouge", order_id=None, regular="1"),
        line(day(-4), regular="weekly"),
    ],
    "names": [
        line(day(-1), goods=code) for code in ("astral", "wide", "blank", "wide", "G")
    ],
    "twice listed": [line(day(-1), ship_dt=day(0))],
    **{f"buys {code}": [line(day(-1), goods=code, ship_dt=day(2))] for code in GOODS},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        order_lines=[
            row | {"customer": customer}
            for customer, rows in LINES.items()
            for row in rows
        ]
        + [line(day(-1), customer="unknown")],
        customers=[
            {"customer": customer}
            for customer in [*LINES, "twice listed", "never bought"]
        ],
        goods_work=[{"goods": code} | fields for code, fields in GOODS.items()],
        regulars=[
            {"regular_sales": "R", "create_dt": create_dt}
            for create_dt in ("2020-03-10", "2020-03-02 12:00:00", None)
        ],
    )


@pytest.fixture(scope="module")
def mart(spark, folder):
    return {row.customer: row for row in order_customer_mart(spark, folder).collect()}


def test_each_known_buyer_has_one_row_with_report_date_and_66_columns(mart):
    assert set(mart) == set(LINES)
    assert {(*row[:3], len(row)) for row in mart.values()} == {
        (day(0), 2020.0, 3.0, 66)
    }


def test_same_day_orders_count_as_one_purchase(mart):
    assert (mart["same day"].order_times, mart["same day"].f_rank) == (2, "F2")


def test_cancelled_returned_and_undated_lines_are_excluded(mart):
    row = mart["lost lines"]
    assert (row.order_times, row.last_order_date, row.latest_goods) == (1, day(-9), "G")


def test_ltv_window_starts_at_running_min_ship_date(mart):
    row = mart["overtaken"]
    assert row.first_ship_date == date(2018, 2, 2)
    assert (row.one_year_ltv, row.two_year_ltv) == (111, 1111)


@pytest.mark.parametrize("customer", ["booked ahead", "fee only day"])
def test_latest_goods_is_null_with_future_or_fee_only_order_date(mart, customer):
    assert (mart[customer].latest_goods, mart[customer].first_goods) == (None, "G")


def test_year_total_uses_forward_looking_window(mart):
    assert (mart["forward"].total_in_a_year, mart["forward"].total_in_a_month) == (
        600,
        300,
    )


def test_first_delivery_total_covers_shipments_under_21_days_after_subscribing(mart):
    assert mart["subscriber"].total_in_a_month_first_regular == 300


def test_makeup_subscription_counts_as_skincare_sales_but_not_skincare_activity(mart):
    row = mart["subscriber"]
    assert row.total_in_a_month_skincare == row.total_in_a_month_make == 700
    assert (row.days_from_last_skincare, row.skincare_active) == (None, False)


def test_activity_and_trailing_year_boundaries_are_inclusive(mart):
    assert mart["just active"].skincare_active and mart["just active"].make_active
    assert (
        not mart["just lapsed"].skincare_active and not mart["just lapsed"].make_active
    )
    assert mart["just lapsed"].one_year_goods == "cream"


def test_empty_sums_and_lists_are_null_and_counts_are_zero(mart):
    row = mart["same day"]
    assert (row.total_in_a_month, row.one_year_ltv, row.third_goods) == (
        None,
        None,
        None,
    )
    assert (row.order_count_in_a_month, row.make_order_times) == (0, 0)


def test_order_spanning_multiple_days_counts_once(mart):
    assert (mart["one order"].make_order_times, mart["one order"].regular_times) == (
        1,
        1,
    )


def test_lists_are_deduplicated_sorted_by_code_point_and_keep_empty_strings(mart):
    assert mart["names"].all_product_name == ",Ｚ,𠮷"
    assert (mart["buys blank"].all_product_name, mart["buys G"].all_product_name) == (
        "",
        None,
    )


def test_duplicate_customer_row_doubles_sums_but_not_counts(mart):
    row = mart["twice listed"]
    assert (row.total_in_a_month, row.one_year_ltv, row.order_count_in_a_month) == (
        200,
        200,
        1,
    )


@pytest.mark.parametrize(
    ("code", "goods_type"),
    [
        ("trial", "メイクトライアル"),
        ("monthly rouge", "メイク本品定期"),
        ("classless", None),
        ("tester", "サンプル"),
        ("powder", "ベースメイク本品"),
        ("rouge", "ポイントメイク本品"),
        ("cream", "スキンケア本品"),
    ],
)
def test_first_matching_rule_determines_goods_type(mart, code, goods_type):
    row = mart[f"buys {code}"]
    assert row.all_goods_type == goods_type
    assert row.first_mtr_date == (day(2) if code == "trial" else None)


def test_tax_rate_depends_on_order_date(spark, shop):
    timestamps = [
        "2019-01-20 23:59:59",
        "2019-01-21",
        "2019-09-30 23:59:59",
        "2019-10-01",
    ]
    folder = shop(
        order_lines=[line(timestamp, price="1188.40") for timestamp in timestamps]
    )
    prices = [
        row.net_price for row in tax_free_prices(spark, folder).orderBy("id").collect()
    ]
    assert prices == [Decimal("1188.40"), 1100, 1100, 1080]


@pytest.mark.parametrize("percent", [8, 10])
def test_net_price_is_exact_and_rounds_half_away_from_zero(spark, percent):
    max_hundredths = 10**18 - 1
    hundredths_df = spark.range(-2000, 2000).union(
        spark.range(-max_hundredths, max_hundredths + 1, max_hundredths)
    )
    price = (F.col("id") * Decimal("0.01")).cast("decimal(18,2)")
    for hundredths, net in hundredths_df.select(
        "id", net_price(price, F.lit(percent))
    ).collect():
        magnitude = int(Fraction(abs(hundredths), 100 + percent) + Fraction(1, 2))
        assert net == (magnitude if hundredths > 0 else -magnitude)


def test_order_base_contains_every_source_column_once(spark, folder, tmp_path):
    order_base(spark, folder, target=str(tmp_path))
    columns = SnapshotTable(spark, f"{tmp_path}/order_base").read().columns
    assert len(columns) == len(set(columns))
    assert {*SCHEMAS["order_lines"].names, *SCHEMAS["goods_work"].names} < set(columns)
