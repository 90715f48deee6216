"""Test source table loading and schema validation."""

import pytest
from pyspark.sql import functions as F

from patronmart import SchemaError, ShopTables
from patronmart.crosscheck import REPORT_DATE
from patronmart.marts.order_mart import build_order_mart
from patronmart.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from patronmart.sources.tables import MART_SOURCES
from tests.comparison import assert_same_rows
from tests.shops import line


def test_schema_error_reports_table_and_all_invalid_columns(spark, messy):
    coupons_df = ShopTables.from_folder(spark, messy).coupons
    invalid_df = coupons_df.drop("used").withColumn(
        "expires_dt", F.col("expires_dt").cast("string")
    )
    with pytest.raises(SchemaError) as exc_info:
        ShopTables.from_frames(coupons=invalid_df).check("coupons")
    assert str(exc_info.value) == (
        "table coupons: column used is missing; column expires_dt is string, expected date"
    )


def test_casting_parses_valid_strings_and_rejects_malformed_values(spark, messy):
    lines_df = ShopTables.from_folder(spark, messy).order_lines
    string_df = lines_df.withColumns(
        {c: F.col(c).cast("string") for c in ("order_dt", "price", "qty")}
    )
    cast_df = ShopTables.from_frames(order_lines=string_df).casting().order_lines
    assert_same_rows(cast_df.collect(), lines_df.collect())

    malformed_tables = ShopTables.from_frames(
        order_lines=lines_df.withColumn("price", F.col("goods"))
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        malformed_tables.casting().order_lines.collect()


def test_drops_columns_not_in_schema(spark, messy):
    lines_df = ShopTables.from_folder(spark, messy).order_lines.withColumn(
        "value", F.lit(1)
    )
    loaded_df = ShopTables.from_frames(order_lines=lines_df).order_lines
    assert loaded_df.columns == SCHEMAS["order_lines"].names


def test_order_mart_builds_with_only_required_columns(spark, messy):
    tables = ShopTables.from_folder(spark, messy)
    minimal_dfs = {
        name: tables.table(name).select(REQUIRED_COLUMNS.get(name, "*"))
        for name in MART_SOURCES
    }
    assert (
        len(
            build_order_mart(ShopTables.from_frames(**minimal_dfs), REPORT_DATE).columns
        )
        == 66
    )


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_file_format_round_trip_preserves_rows(spark, shop, tmp_path, file_format):
    rows = [
        line("2020-01-02 03:04:05", name='口紅, "赤"\n限定', price="19.99"),
        line(None, qty=None),
    ]
    lines_df = ShopTables.from_folder(spark, shop(order_lines=rows)).order_lines
    lines_df.write.save(
        f"{tmp_path}/order_lines.{file_format}", file_format, header=True, escape='"'
    )
    reloaded_df = ShopTables.from_folder(spark, str(tmp_path), file_format).order_lines
    assert_same_rows(reloaded_df.collect(), lines_df.collect())


def test_from_catalog_supports_table_name_overrides(spark, messy):
    lines_df = ShopTables.from_folder(spark, messy).order_lines
    lines_df.createOrReplaceGlobalTempView("orders")
    tables = ShopTables.from_catalog(spark, "global_temp", {"order_lines": "orders"})
    assert tables.order_lines.count() == lines_df.count()
