"""The enriched order lines behind the purchase mart, for line-level analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.orders import first_delivery_flag
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import flagged_lines, aggregate_by_day
from patronmart.plans.lines import customer_lines, with_goods
from patronmart.plans.masters import with_contract_start
from patronmart.sinks.scratch import checkpoint, new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import ShopTables, Source, open_tables

_PURCHASE_DAY_KEYS = ["customer", "order_date"]
_DERIVED_COLUMNS = (
    "goods_type order_date ship_date order_rank max_order_rank first_ship_date "
    "regular_contract_date first_regular_flg"
).split()

MAIN_COLUMNS = (
    "id customer order_id goods order_date ship_date qty price goods_type order_rank "
    "max_order_rank first_ship_date regular_contract_date first_regular_flg"
).split()


def build_enriched_lines(tables: ShopTables, as_of: date) -> DataFrame:
    """Return mart lines with all order and goods columns, uniquely named, and a pre-tax `price`.

    A line appears once for every pair of master rows that match its customer and goods. Ranks,
    contract dates and customer rows are joined on a narrow table first, so that the wide lines
    are shuffled only once.
    """
    lines = customer_lines(tables.order_lines, as_of)
    join_keys = [*_PURCHASE_DAY_KEYS, "regular_sales"]
    grouped = flagged_lines(tables, as_of).groupBy(*join_keys, "counts")
    grouped = checkpoint(grouped.agg(F.min("ship_date").alias("ship_date")))
    days = aggregate_by_day(grouped).join(
        tables.customers.select("customer"), "customer"
    )
    eligible_keys = grouped.filter("counts").select(join_keys)
    contract_dates = with_contract_start(
        eligible_keys, tables.regulars, scatter_by=_PURCHASE_DAY_KEYS
    )
    # Both sides grow with the lines, so avoid a broadcast however well their files compress.
    enrichment = skew_safe_join(contract_dates, days, _PURCHASE_DAY_KEYS).hint("merge")
    double_casts = {
        n: F.col(n).cast("double") for n in ("qty", "amt") if n in lines.columns
    }
    return (
        with_goods(
            skew_safe_join(lines, enrichment, join_keys, null_safe=True),
            tables.goods_work,
        )
        .withColumns(
            {
                **double_casts,
                "price": F.col("net_price"),
                "first_regular_flg": first_delivery_flag(),
            }
        )
        .select(
            *tables.order_lines.columns,
            *tables.goods_work.drop("goods").columns,
            *_DERIVED_COLUMNS,
        )
    )


def order_base(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the enriched lines with all their columns, and return only `MAIN_COLUMNS`."""
    as_of = as_of or today()
    table = SnapshotTable(spark, f"{target or new_scratch_folder(spark)}/order_base")
    lines = build_enriched_lines(open_tables(spark, source), as_of)
    return table.publish(lines, as_of.isoformat()).select(MAIN_COLUMNS)
