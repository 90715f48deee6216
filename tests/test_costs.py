"""Tests that shuffle volume and task size depend on the relevant rows, not the full table."""

import functools
import random

import pytest
from pyspark.sql import functions as F

from patronmart import ShopTables
from patronmart.ingest import upsert
from patronmart.ingest.headers import order_headers
from patronmart.lifecycle.spend import trailing_year_spend
from patronmart.marts import order_mart, refresh, upkeep
from patronmart.marts.stored import get_mart_table
from patronmart.sinks.keyed import KeyedTable
from tests.comparison import assert_matches_sql
from tests.shops import day, line

LINES, PADDING = 1000, 4000
TENTH_OF_PADDING_BYTES = LINES * PADDING // 10


def incompressible_text(seed: int, length: int = PADDING) -> str:
    """Generate random hex text that compresses poorly."""
    return random.Random(seed).randbytes(length // 2).hex()


@pytest.fixture
def wide() -> dict[str, list[dict]]:
    """Return tables with one padded order line per customer and a single line update."""
    defaults = {"subtotal": 110, "amt": 110, "updated_at": day(-2)}
    lines = [
        line(day(-2), customer=f"C{n}", regular=incompressible_text(n), **defaults)
        for n in range(LINES)
    ]
    return {
        "order_lines": lines,
        "order_updates": [lines[0] | {"qty": 2, "update_seq": 1}],
        "customers": [{"customer": row["customer"]} for row in lines],
    }


@pytest.fixture
def big(spark, shop):
    """Return a `ShopTables` factory that broadcasts the product master, as it stays small."""

    def make_tables(**rows_by_table: list[dict]) -> ShopTables:
        tables = ShopTables.from_folder(spark, shop(**rows_by_table))
        return tables.replacing(goods_work=F.broadcast(tables.goods_work))

    return make_tables


@pytest.fixture
def many_parts(monkeypatch):
    """Split the stored order lines into several parts to simulate a large shop."""
    monkeypatch.setattr(
        upsert, "KeyedTable", functools.partial(KeyedTable, rows_per_part=300)
    )


def test_upsert_shuffles_only_changed_lines(
    spark, shop, wide, many_parts, shuffled_bytes
):
    wide["order_lines"] = [
        row | {"status": row["regular"]} for row in wide["order_lines"]
    ]
    folder = shop(**wide)
    assert (
        shuffled_bytes(lambda: upsert.order_lines_upsert(spark, folder).collect())
        < TENTH_OF_PADDING_BYTES
    )


def test_refresh_shuffles_only_changed_lines(
    spark, big, wide, tmp_path, shuffled_bytes
):
    run_refresh = functools.partial(refresh.refresh, spark, target=str(tmp_path))
    run_refresh(big(**wide))
    wide["order_lines"].append(line(day(0), customer="C1"))
    assert shuffled_bytes(lambda: run_refresh(big(**wide))) < TENTH_OF_PADDING_BYTES


def test_daily_publishes_do_not_shuffle_full_rows(
    spark, big, wide, many_parts, shuffled_bytes
):
    assert (
        shuffled_bytes(lambda: upkeep.run_daily_publishes(spark, big(**wide)))
        < TENTH_OF_PADDING_BYTES
    )


def test_initial_report_does_not_shuffle_full_rows(
    spark, big, wide, many_parts, shuffled_bytes
):
    assert (
        shuffled_bytes(lambda: refresh.mart_segment_report(spark, big(**wide)))
        < TENTH_OF_PADDING_BYTES
    )


def test_initial_report_task_count_scales_with_line_count(
    spark, messy, tmp_path, monkeypatch
):
    line_count = ShopTables.from_folder(spark, messy).order_lines.count()
    target = str(tmp_path)
    monkeypatch.setattr(order_mart, "LINES_PER_TASK", line_count // 24)
    report_df = refresh.mart_segment_report(spark, messy, target=target)
    mart_df = get_mart_table(spark, target, order_mart.ORDER_MART).read()
    assert len(mart_df.inputFiles()) > 12
    assert_matches_sql(order_mart.order_customer_mart, mart_df, messy)
    assert_matches_sql(refresh.mart_segment_report, report_df, messy)


@pytest.mark.parametrize("partitions", ["2", "64"])
def test_task_sizing_does_not_shuffle_aggregated_lists(
    spark, big, wide, monkeypatch, configure, shuffled_bytes, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    monkeypatch.setattr(order_mart, "LINES_PER_TASK", LINES // 10)
    product_name = incompressible_text(0, 40_000)
    tables = big(**wide, goods_work=[{"goods": "G", "product_name": product_name}])
    assert shuffled_bytes(
        lambda: order_mart.order_customer_mart(spark, tables)
    ) < 50 * len(product_name)


def test_patch_does_not_shuffle_unchanged_rows(
    spark, shop, wide, tmp_path, shuffled_bytes
):
    wide["customers"] = wide["customers"][:200]
    product_name = incompressible_text(0, 40_000)
    folder = shop(**wide, goods_work=[{"goods": "G", "product_name": product_name}])
    refresh.refresh(spark, folder, str(tmp_path))
    run_patch = functools.partial(
        upkeep.patched_order_mart, spark, folder, target=str(tmp_path)
    )
    assert shuffled_bytes(run_patch) < 50 * len(product_name)


def test_order_headers_shuffles_full_rows_only_for_review_lines(
    spark, shop, wide, shuffled_bytes
):
    wide["order_lines"][0]["amt"] = 1
    assert (
        shuffled_bytes(lambda: order_headers(spark, shop(**wide)))
        < TENTH_OF_PADDING_BYTES
    )


def test_trailing_year_spend_task_count_scales_with_line_count(spark, shop):
    lines = [
        line(day(-7 * n), customer=f"C{n % 3}", goods=f"G{n % 20}") for n in range(120)
    ]
    folder = shop(order_lines=lines)
    spend_df = trailing_year_spend(spark, folder, lines_per_task=5)
    assert spend_df.rdd.getNumPartitions() >= 24
    assert_matches_sql(trailing_year_spend, spend_df, folder)
