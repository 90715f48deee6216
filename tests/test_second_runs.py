"""Test that rerunning jobs on an existing target causes no data loss, stale rows or rollbacks."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from patronmart import ShopTables, rules
from patronmart.crosscheck import crosscheck_sql
from patronmart.ingest.upsert import order_lines_upsert
from patronmart.marts import backfill, order_mart, upkeep
from patronmart.marts.backfill import ORDER_MART_HISTORY, order_mart_backfill
from patronmart.marts.coupon_mart import COUPON_MART
from patronmart.marts.order_mart import (
    ORDER_MART,
    order_customer_mart,
    publish_order_mart,
)
from patronmart.marts.refresh import mart_segment_report, refresh
from patronmart.marts.upkeep import (
    run_daily_publishes,
    order_mart_changes,
    patched_order_mart,
)
from patronmart.sinks.snapshot import read_snapshot_tables
from patronmart.streaming.corrections import stream_order_corrections
from patronmart.streaming.daily_sales import stream_daily_sales
from patronmart.streaming.first_deliveries import stream_first_subscription_lines
from patronmart.streaming.frequency import stream_customer_frequency
from patronmart.streaming.next_coupons import stream_next_coupons
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    with_as_of_date,
)
from tests.shops import coupon, day, line, generate_dirty_shop, write_shop

DATED_STREAMS = [
    stream_customer_frequency,
    stream_daily_sales,
    stream_next_coupons,
    stream_first_subscription_lines,
]


def collect_ranks(mart_df) -> dict[str, str]:
    return dict(mart_df.select("customer", "f_rank").collect())


def count_generations(target: Path) -> int:
    return len(list(target.glob("*/generation*")))


def refuse(*_, **__):
    raise InterruptedError


@pytest.fixture(scope="module")
def younger(tmp_path_factory) -> str:
    """Write an earlier snapshot of the dirty dataset, with every other row of its growing tables."""
    growing_tables = ("order_lines", "regulars", "coupons", "order_updates")
    tables = {
        name: rows[:: 1 + (name in growing_tables)]
        for name, rows in generate_dirty_shop(seed=1).items()
    }
    return write_shop(tmp_path_factory.mktemp("younger"), **tables)


@pytest.mark.parametrize(
    "job", [*DATED_STREAMS, stream_order_corrections, order_lines_upsert]
)
def test_rerun_with_new_source_rows_matches_fresh_run(
    spark, younger, messy, tmp_path, job
):
    job(spark, younger, target=str(tmp_path))
    assert_matches_sql(job, job(spark, messy, target=str(tmp_path)), messy)
    assert count_generations(tmp_path) <= 1


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (stream_daily_sales, "cancelled"),
        (stream_order_corrections, "cancelled"),
        (order_lines_upsert, "cancelled"),
        (order_lines_upsert, "removed"),
        (stream_daily_sales, "registered"),
        (stream_customer_frequency, "registered"),
    ],
)
def test_rerun_with_changed_history_matches_fresh_run(
    spark, shop, tmp_path, job, change
):
    first, *others = lines = [line(day(-2)), line(day(-1)), line(day(-1), customer="B")]
    changes = {
        "cancelled": {"order_lines": [first | {"cancel_dt": day(0)}, *others]},
        "removed": {"order_lines": others},
        "registered": {
            "order_lines": lines,
            "customers": [{"customer": code} for code in "AB"],
        },
    }
    job(spark, shop(order_lines=lines), target=str(tmp_path))
    updated_dir = shop(**changes[change])
    assert_matches_sql(job, job(spark, updated_dir, target=str(tmp_path)), updated_dir)


@pytest.mark.parametrize("job", DATED_STREAMS)
def test_stream_target_rejects_different_as_of_date(spark, empty, tmp_path, job):
    job(spark, empty, day(0), str(tmp_path))
    with pytest.raises(
        ValueError, match=f"as of {day(0)}; {day(1)} needs another target"
    ):
        job(spark, empty, day(1), str(tmp_path))


def test_interleaved_patches_and_refreshes_preserve_order_lines(
    spark, shop, tmp_path, monkeypatch
):
    target = str(tmp_path)
    original_line = line(day(-9))
    updates = [line(day(-8), update_seq=1)]
    patched_order_mart(
        spark, shop(order_lines=[original_line], order_updates=updates), day(-1), target
    )

    tables = {"customers": [{"customer": code} for code in "ABC"]}
    lines = [original_line, line(day(0), customer="B")]
    refresh(spark, shop(order_lines=lines, **tables), target, day(0))

    monkeypatch.setattr(upkeep, "publish_order_mart", refuse)
    updated_dir = shop(
        order_lines=[*lines, line(day(0), customer="C")],
        order_updates=[line(day(-1), customer="B", update_seq=2)],
        **tables,
    )
    patched_df = patched_order_mart(spark, updated_dir, target=target)
    assert collect_ranks(patched_df) == {"A": "F2", "B": "F2", "C": "F1"}
    assert len(list(tmp_path.glob(f"{ORDER_MART}/v*"))) == 1
    with pytest.raises(ValueError, match="later than"):
        patched_order_mart(spark, updated_dir, day(-1), target)


def test_segment_report_does_not_modify_marts_with_different_as_of_date(
    spark, shop, tmp_path
):
    source_dir = shop(order_lines=[line(day(0)), line(day(9))])
    target = str(tmp_path)
    refresh(spark, source_dir, target, day(20))
    files_before = set(tmp_path.rglob("*"))
    assert mart_segment_report(spark, source_dir, target=target).first().f_rank == "F2"
    with pytest.raises(ValueError, match=f"stored as of {day(20)}"):
        mart_segment_report(spark, source_dir, day(0), target)
    assert set(tmp_path.rglob("*")) == files_before


def test_cancellations_returns_and_late_lines_change_segments(spark, shop, tmp_path):
    customers = [{"customer": code} for code in "ABCD"]
    cancelled = line(day(-5))
    returned = line(day(-5), customer="B")
    unchanged = [line(day(-9), customer=code) for code in "ACD"]
    before_dir = shop(
        customers=customers, order_lines=[*unchanged, cancelled, returned]
    )
    publish_order_mart(spark, before_dir, str(tmp_path), day(-1))

    # These lines do not record when they changed, so only the stored mart has the prior day's state.
    changed = [cancelled | {"cancel_dt": day(-4)}, returned | {"return_dt": day(-4)}]
    after_dir = shop(
        customers=customers,
        order_lines=[*unchanged, *changed, line(day(-7), customer="C")],
    )
    publish_order_mart(spark, after_dir, str(tmp_path), day(0))
    changes_df = order_mart_changes(
        spark, ShopTables.from_frames(), target=str(tmp_path)
    )
    expected = [("A", "F2", "F1"), ("B", "F1", "F0"), ("C", "F1", "F2")]
    assert sorted(row[:3] for row in changes_df.collect()) == expected


def test_catalog_tables_point_to_latest_successful_publish(
    spark, shop, tmp_path, monkeypatch
):
    source_dir = shop(
        customers=[{"customer": code} for code in "AAB"],
        order_lines=[line(day(-1), ship_dt=day(0))],
        order_updates=[line(day(0), ship_dt=day(0), update_seq=1)],
        coupons=[coupon("k", day(0), customer="B"), coupon("l", day(3), customer="B")],
    )
    assert sorted(
        run_daily_publishes(
            spark, source_dir, target=str(tmp_path), database="crm"
        ).collect()
    ) == [
        (1, "A", 1, 200.0, None, None),
        (1, "B", None, None, None, day(0)),
        (2, "A", 2, 400.0, None, None),
        (2, "B", None, None, None, day(0)),
        (3, "A", 2, 400.0, None, None),
        (3, "B", None, None, None, day(3)),
    ]
    assert [
        len(list(tmp_path.glob(f"{mart}/v*"))) for mart in (ORDER_MART, COUPON_MART)
    ] == [1, 1]

    failing_df = spark.range(1).selectExpr(
        "int(raise_error('lost the source')) AS order_times"
    )
    monkeypatch.setattr(order_mart, "build_order_mart", lambda *_: failing_df)
    with pytest.raises(Exception, match="lost the source"):
        publish_order_mart(spark, source_dir, str(tmp_path))
    assert spark.sql(f"SELECT order_times FROM crm.{ORDER_MART}").collect() == [(2,)]


def test_backfill_is_point_in_time_correct_and_resumable(
    spark, shop, tmp_path, monkeypatch
):
    source_dir = shop(
        order_lines=[
            line("2019-12-05", cancel_dt="2020-01-01"),
            line("2019-12-06", return_dt="2020-02-29 23:59"),
            line("2019-12-07", created_at="2020-03-01"),
        ]
    )
    target = str(tmp_path)
    build_spy = Mock(wraps=backfill.build_order_mart)
    monkeypatch.setattr(backfill, "build_order_mart", build_spy)
    order_mart_backfill(spark, source_dir, date(2020, 1, 31), target, months=1)
    history_df = order_mart_backfill(spark, source_dir, target=target, months=3)
    expected = [(date(2019, 12, 31), "F2"), (date(2020, 1, 31), "F1")]
    assert sorted(history_df.select("date", "f_rank").collect()) == expected
    assert build_spy.call_count == 3

    order_mart_backfill(
        spark, shop(), date(2020, 1, 31), target, months=1, rebuild=True
    )
    stored_df = read_snapshot_tables(spark, f"{target}/{ORDER_MART_HISTORY}")
    assert stored_df.select("date", "f_rank").collect() == expected[:1]
    assert [path.name for path in tmp_path.iterdir()] == [ORDER_MART_HISTORY]


def test_backfilled_snapshot_matches_point_in_time_sql(spark, sample, tmp_path):
    order_mart_backfill(spark, sample, date(2019, 6, 10), str(tmp_path), months=1)
    with connect(sample) as connection:
        connection.execute(
            f"""CREATE OR REPLACE VIEW order_lines AS
            SELECT * REPLACE (
                if(cancel_dt < '2019-06-01', cancel_dt, NULL) AS cancel_dt,
                if(return_dt < '2019-06-01', return_dt, NULL) AS return_dt
            )
            FROM '{sample}/order_lines.parquet' WHERE coalesce(created_at < '2019-06-01', true);
            CREATE OR REPLACE VIEW regulars AS
            FROM '{sample}/regulars.parquet' WHERE coalesce(create_dt < '2019-06-01', true)"""
        )
        query = with_as_of_date(crosscheck_sql(order_customer_mart), date(2019, 5, 31))
        expected = connection.sql(query).fetchall()
    assert_same_rows(
        read_snapshot_tables(spark, f"{tmp_path}/{ORDER_MART_HISTORY}").collect(),
        expected,
    )


def test_backfill_rebuilds_only_changed_customers_and_matches_full_build(
    spark, shop, tmp_path, monkeypatch
):
    changed = {
        "cancelled": line("2019-11-05", cancel_dt="2020-02-01"),
        "returned": line("2019-11-05", return_dt="2020-02-29 23:59"),
        "loaded late": line("2019-11-05", created_at="2020-02-01"),
        "booked ahead": line("2020-02-29", created_at="2019-12-01"),
        "a year on": line("2019-01-31"),
        "just a year on": line("2019-02-28"),
        "shipped late": line("2019-11-05", ship_dt="2020-02-01"),
        "due in a year": line("2019-11-05", ship_dt="2021-02-28"),
    }
    unchanged = {
        "bought before": line("2020-01-31", ship_dt="2020-01-31"),
        "lapsing": line("2019-10-20", ship_dt="2019-10-31"),
        "just active": line("2019-10-20", ship_dt="2019-11-01"),
        "lapsing in makeup": line("2019-08-20", ship_dt="2019-09-01", goods="M"),
        "within the year": line("2019-03-01"),
    }
    lines = [row | {"customer": code} for code, row in (changed | unchanged).items()]
    product_types = {"G": rules.FULL_SIZE_SKINCARE, "M": rules.FULL_SIZE_MAKEUP}
    source_dir = shop(
        order_lines=lines
        + [line("2018-05-01", customer=code) for code in changed | unchanged],
        customers=[
            {"customer": code}
            for code in [*changed, *unchanged, "shipped late", "lapsing"]
        ],
        goods_work=[
            {"goods": code, "product_kbn": kind} for code, kind in product_types.items()
        ],
    )
    original_build = backfill.build_order_mart
    leap_day = date(2020, 2, 29)
    monkeypatch.setattr(
        backfill, "build_order_mart", build_spy := Mock(wraps=original_build)
    )
    order_mart_backfill(spark, source_dir, leap_day, str(tmp_path), months=2)

    [build_inputs] = [
        call.args[2] for call in build_spy.call_args_list if call.args[1] == leap_day
    ]
    assert {row.customer for row in build_inputs.shipments.collect()} == set(changed)
    full_df = original_build(
        backfill.get_tables_as_of(ShopTables.from_folder(spark, source_dir), leap_day),
        leap_day,
    )
    stored_df = read_snapshot_tables(spark, f"{tmp_path}/{ORDER_MART_HISTORY}").filter(
        f"date = '{leap_day}'"
    )
    assert stored_df.dtypes == full_df.dtypes
    assert_same_rows(stored_df.collect(), full_df.collect())
