"""Count duplicate keys, orphaned references and missing values that silently distort the marts."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.plans.masters import customer_codes, goods_codes
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import MART_SOURCES, ShopTables, Source, open_tables


def _build_report(
    df: DataFrame, total_rows: Column, rules: dict[str, Column]
) -> DataFrame:
    """Aggregate `df` into one row per rule, with its failing and total row counts."""
    counts = {"total_rows": total_rows, **rules}
    return (
        df.agg(*[F.zeroifnull(count).alias(name) for name, count in counts.items()])
        .unpivot("total_rows", list(rules), "rule_name", "bad_rows")
        .select("rule_name", "bad_rows", "total_rows")
    )


def _check_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each key."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    return _build_report(
        key_counts, F.sum("rows"), {f"repeated_{key}": F.sum(F.col("rows") - 1)}
    )


def _check_rows_and_references(
    df: DataFrame,
    master: DataFrame,
    key: str,
    reference_checks: dict[str, Column],
    **row_checks: Column,
) -> DataFrame:
    """Run row-level checks, then check each distinct `key` for referential integrity with `master`."""
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        *[F.count_if(check).alias(name) for name, check in row_checks.items()],
    )
    rules = {
        name: F.sum(F.when(check, F.col("rows")))
        for name, check in reference_checks.items()
    }
    rules |= {name: F.sum(name) for name in row_checks}
    return _build_report(key_counts.join(master, key, "left"), F.sum("rows"), rules)


def source_faults(tables: ShopTables) -> DataFrame:
    """Return the violation count for each data quality rule, including rules with no violations."""
    customers = customer_codes(tables.customers)
    contracts = tables.regulars.groupBy("regular_sales").agg(
        F.count("*").alias("records")
    )
    reports = [
        _check_duplicate_keys(tables.customers, "customer"),
        _check_duplicate_keys(tables.goods_work, "goods"),
        _check_duplicate_keys(tables.coupons, "coupon"),
        _check_rows_and_references(
            skew_safe_join(
                tables.order_lines, goods_codes(tables.goods_work), "goods", "left"
            ),
            customers,
            "customer",
            {"unknown_customer": F.isnull("customer_rows")},
            unknown_goods=F.isnull("goods_rows"),
            no_order_date=F.isnull("order_dt"),
            no_value=F.isnull("price") | F.isnull("qty"),
            shipped_before_order=F.to_date("ship_dt") < F.to_date("order_dt"),
        ),
        _check_rows_and_references(
            tables.order_lines,
            contracts,
            "regular_sales",
            {"unknown_contract": F.isnotnull("regular_sales") & F.isnull("records")},
        ),
        _build_report(
            tables.regulars,
            F.count("*"),
            {
                "incomplete_contract": F.count_if(
                    F.isnull("regular_sales") | F.isnull("create_dt")
                )
            },
        ),
        _check_rows_and_references(
            tables.coupons,
            customers,
            "customer",
            {"unknown_holder": F.isnull("customer_rows")},
            unrankable_coupon=F.isnull("coupon_event") | F.isnull("expires_dt"),
            expires_before_start=F.col("expires_dt") < F.col("s_dt"),
        ),
    ]
    return functools.reduce(DataFrame.union, reports)


def validate_sources(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate the five mart source schemas, then publish and return the data quality report."""
    tables = open_tables(spark, source)
    tables.check(*MART_SOURCES)
    report_table = SnapshotTable(
        spark, f"{target or new_scratch_folder(spark)}/source_faults"
    )
    return report_table.publish(source_faults(tables))
