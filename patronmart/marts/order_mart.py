"""The purchase mart: one row of 66 columns for every known customer with a purchase."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.ingest.upsert import merged_lines_table, sync_order_lines_table
from patronmart.marts.current_sales import MONTH_TOTALS, YEAR_TOTAL, with_current_sales
from patronmart.marts.history import (
    LTV_WINDOWS,
    NTH_SHIP_DATES,
    aggregate_shipments,
    history_aggregates,
    convert_sums_to_yen,
    rank_shipments,
)
from patronmart.marts.lists import SCOPES, build_goods_lists, explode_scoped_goods
from patronmart.marts.order_counts import (
    count_flagged_orders,
    aggregate_order_flags,
    with_condition_bitmask,
)
from patronmart.marts.stored import build_label, get_stored_as_of_date, get_mart_table
from patronmart.plans.days import flag_lines
from patronmart.plans.lines import customer_lines, with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import TRIAL_SETS
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sources.tables import ShopTables, Source, open_tables

ORDER_MART = "agg_order_customers"
PREVIOUS_SEGMENTS = "earlier_segments"

# The columns that define a campaign segment, with defaults for customers not in the mart.
DEFAULT_SEGMENT = {"f_rank": "F0", "skincare_active": False, "make_active": False}

# Building mart rows from this many lines takes a few hundred MB.
LINES_PER_TASK = 500_000


def _list_column_names(attribute: str) -> list[str]:
    return [f"{scope}_{attribute}" for scope in SCOPES]


# The mart's output columns. Downstream consumers rely on this order.
COLUMNS = [
    *"date year month customer f_rank order_times first_order_date last_order_date".split(),
    *["first_ship_date", *NTH_SHIP_DATES, "last_ship_date"],
    *[*MONTH_TOTALS, "order_count_in_a_month", YEAR_TOTAL],
    *"days_from_last_skincare days_from_last_make skincare_active make_active".split(),
    "days_from_last_purchase",
    *_list_column_names("goods_type"),
    *_list_column_names("product_name"),
    *_list_column_names("goods"),
    *LTV_WINDOWS,
    *TRIAL_SETS,
    *"make_order_times make_product_order_time".split(),
    *"skincare_order_times skincare_product_order_time".split(),
    *_list_column_names("goods_line"),
    *"regular_times skin_mois_times skin_seramu_times mat_found_times ground_night_times".split(),
]


def run_date_columns(as_of: date) -> dict[str, Column]:
    """Return literal columns for the as-of date, and for its year and month as doubles."""
    return {
        "date": F.lit(as_of),
        "year": F.lit(float(as_of.year)),
        "month": F.lit(float(as_of.month)),
    }


class AggregatedLines(NamedTuple):
    """The order lines at the three grains used to build the purchase mart."""

    shipments: DataFrame
    orders: DataFrame
    sales: DataFrame


def aggregate_lines(
    order_lines: DataFrame, goods_work: DataFrame, as_of: date, *extra_keys: str
) -> AggregatedLines:
    """Pre-aggregate order lines for the mart, adding `extra_keys` to the grouping keys."""
    sales = with_goods(customer_lines(order_lines, as_of), goods_work)
    shipments = aggregate_shipments(
        flag_lines(order_lines, goods_work, as_of), *extra_keys
    )
    return AggregatedLines(
        shipments,
        aggregate_order_flags(with_condition_bitmask(sales), *extra_keys),
        sales,
    )


def build_order_mart(
    tables: ShopTables, as_of: date, folded: AggregatedLines | None = None
) -> DataFrame:
    """Build the purchase mart from the source lines, or the pre-aggregated lines in `folded`.

    The history is scanned twice: by purchase day for the dates, values and lists, and by order for
    the counts. The month's and coming year's sales read only those shipments. Each scan aggregates
    the lines before any shuffle by customer, and the wide lists are joined last.

    Spark would size partitions by the shipments, but the lists are many times larger. The lines
    are therefore counted eagerly, and a large history gets at least one partition per
    LINES_PER_TASK lines.
    """
    folded = folded or aggregate_lines(tables.order_lines, tables.goods_work, as_of)
    totals = with_current_sales(
        count_flagged_orders(folded.orders), folded.sales, tables.regulars, as_of
    )
    shipments, totals = folded.shipments, filter_known_customers(
        totals, tables.customers
    )
    if (min_partitions := math.ceil(tables.order_lines.count() / LINES_PER_TASK)) > 1:
        num_partitions = max(
            min_partitions, shipments.sparkSession.sparkContext.defaultParallelism
        )
        # Co-partition the totals, or Spark might shuffle the wide lists for the join.
        shipments, totals = (
            df.repartition(num_partitions, "customer") for df in (shipments, totals)
        )
    purchases = explode_scoped_goods(rank_shipments(shipments), as_of)
    metrics = build_goods_lists(
        purchases, tables.goods_work, SCOPES, *history_aggregates(as_of)
    )
    return (
        convert_sums_to_yen(
            metrics.join(totals, "customer"), (*MONTH_TOTALS, YEAR_TOTAL, *LTV_WINDOWS)
        )
        .withColumns(run_date_columns(as_of))
        .select(COLUMNS)
    )


def publish_order_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date | None = None,
    grace: int = 0,
    patchable: bool = False,
) -> DataFrame:
    """Replace the stored purchase mart under `target`, as of today unless a date is given.

    If the target has a merged order lines table, the source is upserted into it and the mart is
    built from it, so no merged update is lost. `patchable` creates that table if the source has
    the `updated_at` column needed to merge.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines_table = merged_lines_table(tables.order_lines, target)
    if (
        lines_table.current()
        or patchable
        and "updated_at" in tables.order_lines.columns
    ):
        sync_order_lines_table(tables.order_lines, target).compact()
        tables = tables.replacing(order_lines=lines_table.read())
    archive_segments(spark, target, as_of)
    mart = get_mart_table(spark, target, ORDER_MART, grace)
    return mart.publish(
        build_order_mart(tables, as_of), build_label(as_of, lines_table)
    )


def archive_segments(spark: SparkSession, target: str, as_of: date) -> None:
    """Archive the stored mart's segments before a build for a later date replaces it."""
    if (
        stored_date := get_stored_as_of_date(spark, target, ORDER_MART)
    ) and stored_date < as_of:
        segments = (
            get_mart_table(spark, target, ORDER_MART)
            .read()
            .select("customer", *DEFAULT_SEGMENT)
        )
        get_mart_table(spark, target, PREVIOUS_SEGMENTS).publish(
            segments, str(stored_date)
        )


def order_customer_mart(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build and publish the purchase mart, and return the stored snapshot."""
    return publish_order_mart(spark, source, target or new_scratch_folder(spark), as_of)
