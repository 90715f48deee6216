"""Test the daily refresh, incremental updates, recovery after interruption, and the CLI."""

import shutil

import pytest

from patronmart import SchemaError, ShopTables, clock
from patronmart.cli import main
from patronmart.marts.coupon_mart import COUPON_MART
from patronmart.marts.order_mart import ORDER_MART, order_customer_mart
from patronmart.marts.refresh import (
    PUBLISHERS,
    compute_control_totals,
    mart_segment_report,
    refresh,
)
from patronmart.marts.stored import get_mart_table
from patronmart.marts.upkeep import patched_order_mart
from patronmart.sinks.keyed import KeyedTable
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import MART_SOURCES
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.shops import coupon, day, line


def stop(*_):
    raise InterruptedError


def test_refresh_writes_nothing_if_any_source_schema_is_invalid(spark, messy, tmp_path):
    source_dfs = {
        name: ShopTables.from_folder(spark, messy).table(name) for name in MART_SOURCES
    }
    source_dfs["regulars"] = source_dfs["regulars"].drop("create_dt")
    with pytest.raises(SchemaError, match="regulars"):
        refresh(spark, ShopTables.from_frames(**source_dfs), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_refresh_interrupted_between_marts_completes_on_restart(
    spark, shop, tmp_path, monkeypatch
):
    target = str(tmp_path)
    refresh(spark, shop(order_lines=[line(day(-5))]), target, day(-1))
    source_dir = shop(
        customers=[{"customer": "B"}],
        order_lines=[line(day(-1), customer="B"), line(day(0), customer="B")],
        coupons=[coupon("k", day(0), customer="B")],
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(PUBLISHERS, ORDER_MART, stop)
        refresh(spark, source_dir, target, day(0))
    assert_same_rows(
        compute_control_totals(spark, target).collect(),
        [(ORDER_MART, day(-1), 1, 1, 1), (COUPON_MART, day(0), 1, 1, 1)],
    )

    assert_same_rows(
        refresh(spark, source_dir, target, day(0)).collect(),
        [(ORDER_MART, day(0), 1, 1, 2), (COUPON_MART, day(0), 1, 1, 1)],
    )
    for mart in PUBLISHERS:
        assert get_mart_table(spark, target, mart).read().select(
            "customer"
        ).collect() == [("B",)]

    no_sources = ShopTables.from_frames()
    report_df = mart_segment_report(spark, no_sources, day(0), target)
    assert report_df.select("f_rank", "with_other_coupon").collect() == [("F2", 1)]


@pytest.mark.parametrize("stopped", [False, True])
def test_incremental_update_matches_full_rebuild_from_merged_lines(
    spark, messy, tmp_path, monkeypatch, stopped
):
    merged_dir = shutil.copytree(messy, tmp_path / "merged")
    with connect(messy) as connection:
        connection.execute(f"""COPY (
                FROM (FROM order_lines UNION ALL BY NAME FROM order_updates)
                QUALIFY row_number() OVER (
                    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_seq DESC NULLS LAST
                ) = 1
            ) TO '{merged_dir}/order_lines.parquet'""")
    target = str(tmp_path / "target")
    original_upsert = KeyedTable.upsert
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                KeyedTable, "upsert", lambda *args: stop(original_upsert(*args))
            )
            patched_order_mart(spark, messy, target=target)
    assert_matches_sql(
        order_customer_mart, patched_order_mart(spark, messy, target=target), merged_dir
    )


def test_refresh_command_registers_marts_in_catalog(spark, shop, tmp_path, capsys):
    source_dir = shop(order_lines=[line(day(-5)), line(day(0))])
    location_args = [
        "--source",
        source_dir,
        "--target",
        str(tmp_path),
        "--database",
        "default",
    ]
    main(["refresh", *location_args, "--as-of", str(day(-1))])
    assert ORDER_MART in capsys.readouterr().out
    assert spark.sql(f"SELECT date, f_rank FROM {ORDER_MART}").collect() == [
        (day(-1), "F1")
    ]
    assert spark.table(COUPON_MART).count() == 1


def test_run_command_writes_output_of_listed_job(
    spark, shop, tmp_path, capsys, monkeypatch
):
    monkeypatch.delenv(clock.TODAY_ENV_VAR)
    main(["list"])
    assert "order_frequency_rank: Rank each customer" in capsys.readouterr().out
    source_dir = shop(order_lines=[line(day(-5)), line(day(9))])
    main(
        [
            "run",
            "order_frequency_rank",
            "--source",
            source_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert SnapshotTable(spark, str(tmp_path)).read().first().order_times == 2
