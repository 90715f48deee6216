"""Tests for the tables written by export loading, upserts and deduplication."""

from datetime import datetime

from pyspark.sql import functions as F

from patronmart import ShopTables
from patronmart.ingest.export import ACCEPTED, QUARANTINE, load_order_export
from patronmart.ingest.headers import REVIEW, order_headers
from patronmart.ingest.upsert import (
    MAIN_COLUMNS,
    merge_updates,
    order_lines_upsert,
    sync_order_lines_table,
)
from patronmart.quality.duplicates import reimported_lines
from patronmart.sinks.snapshot import SnapshotTable, read_snapshot_tables
from patronmart.sources.schemas import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.shops import day, line


def test_export_load_is_idempotent_and_quarantine_preserves_raw_values(
    spark, shop, tmp_path
):
    # The second row is corrupted on purpose.
    folder = shop(
        order_export=[
            {"export_row": 1, "order_dt": " 2020/02/29 ", "price": "12.5", "qty": ""},
            {"export_row": 2, "order_dt": "2019-02-29", "price": "¥100", "qty": " 3"},
        ]
    )
    for batch_id in ("monday", "monday", "tuesday"):
        load_order_export(spark, folder, str(tmp_path), batch_id)
    accepted_df = read_snapshot_tables(spark, f"{tmp_path}/{ACCEPTED}").select(
        "order_dt", "price", "qty"
    )
    assert accepted_df.collect() == [(datetime(2020, 2, 29), 12.5, None)] * 2
    rejected_df = read_snapshot_tables(spark, f"{tmp_path}/{QUARANTINE}").select(
        "price", "qty", "bad_fields"
    )
    assert rejected_df.collect() == [("¥100", " 3", "order_dt,price")] * 2


def test_batched_upsert_matches_single_upsert_and_replay_writes_no_rows(
    spark, messy, tmp_path
):
    tables = ShopTables.from_folder(spark, messy)
    lines_table = sync_order_lines_table(tables.order_lines, str(tmp_path))
    for batch_filter in (
        F.col("update_seq") >= 150,
        F.col("update_seq") < 200,
        F.lit(True),
    ):
        merge_updates(lines_table, tables.order_updates.filter(batch_filter))
    assert spark.read.parquet(lines_table.current().path).isEmpty()
    assert set(SCHEMAS["order_lines"].names) < set(lines_table.read().columns)
    assert_matches_sql(
        order_lines_upsert, lines_table.read().select(MAIN_COLUMNS), messy
    )


def test_writes_deduplicated_lines_with_all_columns(spark, shop, tmp_path):
    updated_at_by_id = {1: day(1), 2: day(1), 3: day(0), 4: None}
    duplicate_lines = [
        line(day(0), id=n, sales="S", detail=1, updated_at=ts)
        for n, ts in updated_at_by_id.items()
    ]
    null_detail_lines = [line(day(0), id=n, sales="S") for n in (5, 6)]
    duplicates_df = reimported_lines(
        spark, shop(order_lines=duplicate_lines + null_detail_lines), str(tmp_path)
    )
    assert sorted(duplicates_df.select("id", "kept_id").collect()) == [
        (1, 2),
        (3, 2),
        (4, 2),
    ]
    deduplicated_df = SnapshotTable(spark, f"{tmp_path}/unique_order_lines").read()
    assert deduplicated_df.columns == SCHEMAS["order_lines"].names
    assert sorted(row.id for row in deduplicated_df.collect()) == [2, 5, 6]


def test_validates_orders_against_lines_and_writes_failures_for_review(
    spark, shop, tmp_path
):
    second_line_by_finding = {
        "ok": {"amt": "0.99", "cancel_dt": day(0)},
        "unbalanced": {"amt": -1},
        "incomplete": {"amt": None},
        "conflicting": {"amt": None, "total": 7, "updated_at": None},
    }
    defaults = {"subtotal": 100, "amt": 100, "updated_at": day(0)}
    lines = [
        line(day(0), order_id=finding, **defaults | overrides)
        for finding, second_line in second_line_by_finding.items()
        for overrides in ({}, second_line)
    ]
    folder = shop(order_lines=[*lines, line(day(0), order_id=None)])
    orders_df = order_headers(spark, folder, str(tmp_path))
    assert sorted(
        orders_df.select("order_id", "finding", "total", "live_lines").collect()
    ) == [
        (finding, finding, None, 1 if finding == "ok" else 2)
        for finding in sorted(second_line_by_finding)
    ]
    review_df = SnapshotTable(spark, f"{tmp_path}/{REVIEW}").read()
    assert sorted(row.id for row in review_df.collect()) == [
        row["id"] for row in lines[2:]
    ]
