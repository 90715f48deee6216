"""Tests for the coupon mart and campaign jobs against hand-computed results."""

from datetime import date, timedelta

import pytest

from patronmart import clock
from patronmart.campaigns.audiences import birthday_coupon_gaps, coupon_expiry_reminders
from patronmart.campaigns.holdings import coupons_held_at_purchase
from patronmart.campaigns.uplift import EXCLUSION_REASONS, coupon_uplift, holdout_uplift
from patronmart.marts.coupon_mart import (
    coupon_customer_mart,
    coupon_mart_changes,
    publish_coupon_mart,
)
from tests.comparison import assert_same_rows, query
from tests.shops import coupon, day, line


def read_parquet_recursively(spark, folder: str):
    return spark.read.parquet(folder, recursiveFileLookup=True)


def collect_slots(mart_df) -> list:
    slot_columns = [
        "hb_coupon_event_name",
        "coupon_event_name_1",
        "coupon_event_name_2",
    ]
    return mart_df.select("customer", *slot_columns).collect()


def test_slots_hold_earliest_expiring_coupons(spark, shop):
    folder = shop(
        customers=[{"customer": code} for code in "AABCD"],
        coupons=[
            coupon("expired", day(-1)),
            coupon("no campaign", day(0), coupon_event=None),
            coupon("used, ends today", day(0), used=True),
            coupon("not started", day(5), s_dt=day(3), coupon_event="hbd202003"),
            coupon("third", day(6)),
            coupon("birthday b", day(9), coupon_event="HBD202003"),
            coupon("birthday a", day(9), coupon_event="HBD202004"),
            coupon("only", day(1), customer="B"),
            coupon("twice", day(1), customer="C"),
            coupon("twice", day(1), customer="C"),
        ],
    )
    assert_same_rows(
        collect_slots(coupon_customer_mart(spark, folder)),
        [("A", "birthday a", "used, ends today", "not started")] * 2
        + [
            ("B", None, "only", None),
            ("C", None, "twice", "twice"),
            ("D", None, None, None),
        ],
    )


def test_publish_defaults_as_of_date_to_today(spark, shop, tmp_path, monkeypatch):
    monkeypatch.delenv(clock.TODAY_ENV_VAR)
    two_days = timedelta(days=2)
    coupons = [
        coupon("past", date.today() - two_days),
        coupon("coming", date.today() + two_days),
    ]
    mart_df = publish_coupon_mart(spark, shop(coupons=coupons), str(tmp_path))
    assert collect_slots(mart_df) == [("A", None, "coming", None)]


def test_changes_record_slot_shifts_and_overwrite_same_day_output(
    spark, shop, tmp_path
):
    output_path = f"{tmp_path}/coupon_mart_changes/{day(1)}"
    folder = shop(coupons=[coupon("a", day(0)), coupon("b", day(4))])
    coupon_mart_changes(spark, folder, target=str(tmp_path))
    assert_same_rows(
        read_parquet_recursively(spark, output_path).collect(),
        [("A", "other_1", "a", "b", day(4)), ("A", "other_2", "b", None, None)],
    )
    coupon_mart_changes(
        spark, shop(coupons=[coupon("b", day(4))]), target=str(tmp_path)
    )
    assert read_parquet_recursively(spark, output_path).isEmpty()


def test_shared_messaging_id_gets_one_reminder_in_daily_output(spark, shop, tmp_path):
    folder = shop(
        customers=[{"customer": code, "line_id": "home"} for code in "AB"],
        coupons=[
            coupon("k2", day(7)),
            coupon("k1", day(2), customer="B"),
            coupon("late", day(8)),
            coupon("spent", day(1)),
            coupon("spent", None, customer=None, used=True),
        ],
    )
    for _ in range(2):
        coupon_expiry_reminders(spark, folder, target=str(tmp_path))
    output_path = f"{tmp_path}/coupon_expiry_reminders/{day(0)}"
    assert read_parquet_recursively(spark, output_path).collect() == [
        ("home", 2, "k1,k2", day(2))
    ]


def test_coupon_with_overlapping_validity_periods_is_counted_once(spark, shop):
    folder = shop(
        order_lines=[line(day(n)) for n in (-50, -15, -5)],
        coupons=[
            coupon("k", day(0), s_dt=day(-30)),
            coupon("k", day(-10), s_dt=day(-20)),
        ],
    )
    assert_same_rows(
        coupons_held_at_purchase(spark, folder)
        .drop("customer", "birthday_held")
        .collect(),
        [(day(-50), 0, None, None), (day(-15), 1, "k", 5), (day(-5), 1, "k", 5)],
    )


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2020, 12, 20), [("new year", date(2021, 1, 1))]),
        (date(2021, 1, 2), [("leap day", date(2021, 2, 28))]),
    ],
)
def test_birthday_gaps_handle_year_rollover_and_leap_days(spark, shop, as_of, expected):
    birth_dates = {
        "new year": "1990-01-01",
        "leap day": "1988-02-29",
        "december": "1970-12-19",
    }
    folder = shop(
        customers=[
            {"customer": code, "birth": birth} for code, birth in birth_dates.items()
        ]
    )
    gaps_df = birthday_coupon_gaps(spark, folder, as_of)
    assert gaps_df.select("customer", "birthday").collect() == expected


def test_uplift_recovers_known_effect_despite_selection_bias(spark, shop):
    # Active customers buy in January regardless and get most coupons. Only WORKS adds a purchase.
    groups = [(True, "WORKS1", 8), (True, "IDLE1", 8), (True, None, 2)]
    groups += [(False, "WORKS1", 2), (False, "IDLE1", 2), (False, None, 20)]
    profiles = [
        (is_active, event) for is_active, event, size in groups for _ in range(size)
    ]
    lines, coupons = [], []
    for customer_id, (is_active, event) in enumerate(profiles):
        order_dates = ["2019-12-28", "2020-01-10"] if is_active else ["2019-06-01"]
        order_dates += ["2020-01-20"] if event == "WORKS1" else []
        lines += [
            line(order_date, customer=str(customer_id)) for order_date in order_dates
        ]
        coupon_fields = {
            "customer": str(customer_id),
            "coupon_event": event,
            "s_dt": "2020-01-01",
        }
        coupons += (
            [coupon(f"K{customer_id}", "2020-01-31", **coupon_fields)] if event else []
        )
    customers = [{"customer": str(customer_id)} for customer_id in range(len(profiles))]
    folder = shop(order_lines=lines, coupons=coupons, customers=customers)
    uplift_df = coupon_uplift(spark, folder, date(2020, 2, 10)).select(
        "campaign", "matched", "uplift"
    )
    assert_same_rows(uplift_df.collect(), [("WORKS", 10, 1.0), ("IDLE", 10, 0.0)])


def test_control_customer_is_censored_at_own_coupon_start(spark, shop):
    # B buys once in the ten days before their coupon starts, a rate of three per month.
    # B's next purchase falls within the coupon period and must not count.
    order_dates = {
        "A": ["2019-06-01", "2020-01-03"],
        "B": ["2019-06-01", "2020-01-10", "2020-01-11"],
    }
    folder = shop(
        customers=[{"customer": code} for code in order_dates],
        order_lines=[
            line(order_date, customer=code)
            for code in order_dates
            for order_date in order_dates[code]
        ],
        coupons=[
            coupon("k", "2020-01-31", s_dt="2020-01-01"),
            coupon("l", "2020-01-31", s_dt="2020-01-11", customer="B"),
        ],
    )
    uplift_df = coupon_uplift(spark, folder, date(2020, 1, 31))
    columns = ["issued", "matched", "too_recent", "purchases_with", "purchases_without"]
    assert_same_rows(uplift_df.select(columns).collect(), [(2, 1, 1, 1.0, 3.0)])


def test_uplift_accounts_for_every_campaign_coupon(spark, messy):
    rows = coupon_uplift(spark, messy).collect()
    assert all(
        row.issued == row.matched + sum(row[reason] for reason in EXCLUSION_REASONS)
        for row in rows
    )
    [(issued_count,)] = query(messy, "SELECT count(coupon_event) FROM coupons")
    assert sum(row.issued for row in rows) == issued_count


def test_holdout_uplift_recovers_effect_despite_imbalanced_control_group(spark, shop):
    # The coupon adds one purchase. Active customers buy regardless and are rarely held out.
    profiles = (
        [(True, True)] * 6 + [(True, False), (False, True)] + [(False, False)] * 6
    )
    campaign_fields = {"coupon_event": "APP1", "s_dt": "2020-01-01"}
    lines = []
    coupons = []
    for customer_id, (is_active, has_coupon) in enumerate(profiles):
        order_dates = ["2019-12-28", "2020-01-10"] * is_active + [
            "2020-01-20"
        ] * has_coupon
        lines += [
            line(order_date, customer=str(customer_id)) for order_date in order_dates
        ]
        coupons += [
            coupon(
                f"K{customer_id}", day(0), customer=str(customer_id), **campaign_fields
            )
        ] * has_coupon
    # Customers 5 and 7 received the coupon despite being in the holdout group.
    holdouts = [
        {"holdout_id": n, "customer": str(n), **campaign_fields}
        for n in range(5, len(profiles))
    ]
    folder = shop(order_lines=lines, coupons=coupons, coupon_holdouts=holdouts)
    assert holdout_uplift(spark, folder).collect() == [("APP", 7, 0, 0, 7, 7, 1.0, 0.0)]
