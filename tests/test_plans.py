"""Test the physical plan properties that affect scalability: pushdown, shuffles and scans."""

import re

import pytest

from patronmart import ShopTables
from patronmart.crosscheck import REPORT_DATE
from patronmart.marts.coupon_mart import build_coupon_mart
from patronmart.marts.history import order_frequency_rank
from patronmart.marts.order_base import build_enriched_lines
from patronmart.marts.order_mart import build_order_mart, aggregate_lines
from patronmart.sales.monthly import new_repeat_returning_sales
from patronmart.trace.inputs import read_goods


@pytest.fixture
def plan(configure, capsys):
    """Return a helper that captures physical plans; only the product master fits the broadcast threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "300k",
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, large) -> ShopTables:
    return ShopTables.from_folder(spark, large)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, plan):
    [scan] = re.findall(
        r"FileScan.*order_lines.*", plan(order_frequency_rank(spark, tables))
    )
    for pushed_filter in (
        "IsNull(cancel_dt)",
        "IsNull(return_dt)",
        "LessThan(order_dt,2020-03-16",
    ):
        assert pushed_filter in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert sorted(scanned_columns) == [
        "cancel_dt",
        "customer",
        "goods",
        "order_dt",
        "return_dt",
    ]


def test_order_mart_aggregates_before_customer_shuffles_and_avoids_row_expansion(
    tables, plan
):
    plan_text = plan(build_order_mart(tables, REPORT_DATE))
    shuffle_inputs = re.findall(r"- Exchange .*customer.*\n\W*(\w+)", plan_text)
    assert set(shuffle_inputs) == {"HashAggregate", "ObjectHashAggregate"}
    assert not re.search(
        "Expand|Cartesian|NestedLoop|Python|SinglePartition", plan_text
    )


def test_product_text_columns_are_pruned_before_basket_aggregation(tables, plan):
    shipments_df = aggregate_lines(
        tables.order_lines, tables.goods_work, REPORT_DATE
    ).shipments
    aggregate_inputs = re.findall(
        r"\) ObjectHashAggregate\nInput .*", plan(shipments_df, "formatted")
    )
    assert aggregate_inputs
    assert not re.search("product_kbn|goods_type|category", "".join(aggregate_inputs))


def test_coupon_mart_scans_once_and_applies_group_limit_before_shuffle(tables, plan):
    plan_text = plan(build_coupon_mart(tables, REPORT_DATE))
    assert plan_text.count("coupons.parquet") == plan_text.count("Join") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)


def test_wide_rows_are_shuffled_once(tables, plan):
    plan_text = plan(build_enriched_lines(tables, REPORT_DATE), "formatted")
    assert len(re.findall(r"\) Exchange\nInput .*sales_kana", plan_text)) == 1


@pytest.mark.parametrize(
    ("declare", "scans"),
    [
        (lambda spark, tables: build_order_mart(tables, REPORT_DATE), 2),
        (lambda spark, tables: build_enriched_lines(tables, REPORT_DATE), 2),
        (new_repeat_returning_sales, 2),
        (read_goods, 0),
    ],
)
def test_order_history_is_scanned_at_most_twice(
    spark, tables, plan, monkeypatch, declare, scans
):
    plans = []
    dataframe_cls = type(tables.order_lines)
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan(df)) or original_checkpoint(df),
    )
    plans.append(plan(declare(spark, tables)))
    file_scans = re.findall(r"FileScan.*order_lines.*", "".join(plans))
    assert (
        sum("GreaterThanOrEqual(ship_dt,2020-03-01" not in scan for scan in file_scans)
        == scans
    )
