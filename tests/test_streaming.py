"""Test that streaming jobs recover from failures and update stored results for late-arriving rows."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from patronmart import ShopTables
from patronmart.sinks.keyed import KeyedTable
from patronmart.streaming.corrections import OrderCorrections, stream_order_corrections
from patronmart.streaming.daily_sales import DailySales, stream_daily_sales
from patronmart.streaming.feeds import run_until_caught_up, file_stream
from patronmart.streaming.first_deliveries import (
    FirstDeliveries,
    stream_first_subscription_lines,
)
from patronmart.streaming.frequency import stream_customer_frequency
from patronmart.streaming.next_coupons import stream_next_coupons
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shops import day, line, write_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a file to a table's landing directory and returns its file stream."""
    file_ids = itertools.count()

    def write_landing_file(table_name: str, *rows: dict):
        landing_dir = tmp_path / "landing" / table_name
        write_table(landing_dir / f"{next(file_ids)}.parquet", table_name, list(rows))
        return file_stream(spark, table_name, str(landing_dir))

    return write_landing_file


@pytest.mark.parametrize(
    ("job", "last_table_written"),
    [
        (stream_customer_frequency, "customers"),
        (stream_daily_sales, "days"),
        (stream_next_coupons, "customers"),
        (stream_order_corrections, "lines"),
        (stream_order_corrections, "customers"),
        (stream_first_subscription_lines, "contracts"),
        (stream_first_subscription_lines, "lines"),
    ],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, messy, tmp_path, monkeypatch, job, last_table_written
):
    original_upsert = KeyedTable.upsert
    batch_ids = []
    pending_failures = [last_table_written]

    def upsert_and_fail_once(table, df, batch_id):
        result = original_upsert(table, df, batch_id)
        if table.path.endswith(last_table_written):
            batch_ids.append(batch_id)
            if batch_id == 2 and pending_failures:
                raise InterruptedError(pending_failures.pop())
        return result

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_fail_once)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, messy, target=str(tmp_path))
    assert_matches_sql(job, job(spark, messy, target=str(tmp_path)), messy)
    assert batch_ids == [1, 2, 2, 3]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_late_line_updates_only_affected_date(
    spark, shop, deliver, tmp_path, compact_after
):
    job = DailySales(spark, str(tmp_path))
    master_tables = ShopTables.from_folder(spark, shop())
    job.table.compact_after = compact_after
    for offset in (-900, -1, 0, -900):
        run_until_caught_up(
            job.writer(deliver("order_lines", line(day(offset))), master_tables, day(0))
        )
    assert_same_rows(
        job.read().collect(),
        [(day(-900), None, 2, 220), (day(-1), None, 1, 100), (day(0), None, 1, 100)],
    )
    assert spark.read.parquet(job.table.current().path).count() == 1


def test_order_corrections_delete_and_insert_customer_rows(
    spark, shop, deliver, tmp_path
):
    original_line = line(day(-1), updated_at=day(0))
    job = OrderCorrections(spark, str(tmp_path))
    job.start_from(
        ShopTables.from_folder(spark, shop(order_lines=[original_line])).order_lines
    )
    steps = [
        ({"update_seq": 1, "cancel_dt": day(1)}, []),
        ({"update_seq": 3, "customer": "B", "qty": 2}, [("B", 1, 1, 200)]),
        ({"update_seq": 4, "updated_at": day(-1)}, [("B", 1, 1, 200)]),
    ]
    for change, expected in steps:
        run_until_caught_up(
            job.writer(deliver("order_updates", original_line | change))
        )
        assert job.read().collect() == expected


def test_first_delivery_flag_is_set_and_cleared_as_contracts_arrive(
    spark, deliver, tmp_path
):
    job = FirstDeliveries(spark, str(tmp_path))
    lines_stream = deliver(
        "order_lines", line(day(-3), regular_sales="R", ship_dt=day(0))
    )
    for create_date, expected_flag in [
        (None, None),
        (day(-20), 1),
        (day(-21), None),
        (day(-2), None),
    ]:
        contracts_stream = deliver(
            "regulars", {"regular_sales": "R", "create_dt": create_date}
        )
        run_until_caught_up(job.writer(lines_stream, contracts_stream, day(0)))
        assert [row.first_regular_flg for row in job.read().collect()] == [
            expected_flag
        ]


def test_customer_master_is_read_once_per_run(spark, shop, deliver, tmp_path):
    source_dir = shop()
    job = DailySales(spark, str(tmp_path))
    lines_stream = deliver("order_lines", line(day(0)))
    writer = job.writer(lines_stream, ShopTables.from_folder(spark, source_dir), day(0))
    # Corrupt the customer master so that any micro-batch that rereads it fails.
    Path(source_dir, "customers.parquet").write_bytes(b"unreadable")
    run_until_caught_up(writer)
    assert job.read().collect() == [(day(0), None, 1, 100)]


def test_stream_ignores_uncommitted_input_files(spark, shop, tmp_path):
    lines = [line(day(0))]
    inbox_dir = Path(DailySales(spark, str(tmp_path)).folder, "inbox", "order_lines")
    write_table(
        inbox_dir / "v00000000-1-delivery" / "part.parquet", "order_lines", lines
    )
    sales_df = stream_daily_sales(spark, shop(order_lines=lines), target=str(tmp_path))
    assert sales_df.collect() == [(day(0), None, 1, 100)]


def test_state_partitions_sets_state_store_count_and_preserves_session_conf(
    spark, messy, tmp_path
):
    ranks_df = stream_customer_frequency(
        spark, messy, target=str(tmp_path), state_partitions=2
    )
    assert_matches_sql(stream_customer_frequency, ranks_df, messy)
    assert len(list(tmp_path.glob("*/*/progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
