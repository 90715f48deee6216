"""Backfill point-in-time snapshots of the order mart for past month ends."""

import functools
import itertools
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart import rules
from patronmart.clock import today
from patronmart.functions.dates import days_since, last_month_ends, month_of
from patronmart.functions.orders import is_active
from patronmart.marts.current_sales import (
    MONTH_TOTALS,
    SALE_COLUMNS,
    YEAR_TOTAL,
    current_period,
)
from patronmart.marts.order_counts import aggregate_order_flags
from patronmart.marts.order_mart import (
    AggregatedLines,
    build_order_mart,
    aggregate_lines,
    run_date_columns,
)
from patronmart.operators.joins import split_by_bloom_filter, bloom_filtered_join
from patronmart.sinks.scratch import new_scratch_folder, written
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import ShopTables, Source, open_tables

ORDER_MART_HISTORY = "order_mart_history"

MAIN_COLUMNS = (
    "date customer f_rank order_times last_order_date last_ship_date total_in_a_month "
    "total_in_a_month_first_regular order_count_in_a_month total_in_a_year skincare_active "
    "make_active days_from_last_purchase one_year_goods_type latest_goods one_year_ltv "
    "regular_times"
).split()

# The months in which a line was loaded, ordered, and cancelled or returned.
_EVENT_MONTH_COLUMNS = ("load_month", "order_month", "undo_month")


def get_tables_as_of(tables: ShopTables, day: date) -> ShopTables:
    """Return the tables without order lines, contracts, cancellations and returns after `day`.

    Rows with a null load timestamp are kept. Master tables have no history and are used as is.
    """

    def is_after_cutoff(column: str) -> Column:
        return F.coalesce(F.col(column).cast("date") > day, F.lit(False))

    reversals = {
        name: F.when(~is_after_cutoff(name), F.col(name))
        for name in ("cancel_dt", "return_dt")
    }
    return tables.replacing(
        order_lines=tables.order_lines.filter(
            ~is_after_cutoff("created_at")
        ).withColumns(reversals),
        regulars=tables.regulars.filter(~is_after_cutoff("create_dt")),
    )


def order_mart_backfill(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
    months: int = 12,
    rebuild: bool = False,
    dates_at_once: int = 4,
) -> DataFrame:
    """Backfill the order mart for the last `months` month ends up to `as_of`; return main columns.

    Each date is a separate table in the history folder; `read_snapshot_tables` reads them as one.
    Published dates are skipped unless `rebuild` is set, so a restart resumes with the missing
    dates. The current mart is not modified.
    """
    target, tables = target or new_scratch_folder(spark), open_tables(spark, source)
    month_ends = last_month_ends(as_of or today(), months)
    history = {
        day: SnapshotTable(spark, f"{target}/{ORDER_MART_HISTORY}/{day}", grace=0)
        for day in month_ends
    }
    pending = {
        day: table for day, table in history.items() if rebuild or not table.current()
    }
    if len(pending) > 1:
        _backfill_dates(pending, tables, dates_at_once)
    else:
        for day, table in pending.items():
            table.publish(
                build_order_mart(get_tables_as_of(tables, day), day), str(day)
            )
    marts = [table.read() for table in history.values()]
    return functools.reduce(DataFrame.union, marts).select(MAIN_COLUMNS)


def _backfill_dates(
    history: dict[date, SnapshotTable], tables: ShopTables, max_workers: int
) -> None:
    """Aggregate order lines once, then build the first date in full and later dates incrementally.

    Only changed customers are rebuilt; the other rows are carried forward. Snapshots from earlier
    runs are never reused, as their source tables may have differed. This ensures that every date
    matches a full build.
    """
    first, *later_days = days = list(history)

    def get_changed_customers(day: date) -> DataFrame:
        return changes.filter(F.col("date") == day).select("customer")

    def build_for_date(day: date) -> DataFrame:
        as_of_tables = get_tables_as_of(tables, day)
        if day == first:
            return build_order_mart(
                as_of_tables, day, _filter_live_as_of(aggregated, day)
            )
        # Bloom filter false positives are harmless: the filtered customer master excludes them.
        candidates = AggregatedLines(
            *(
                split_by_bloom_filter(df, get_changed_customers(day), "customer")[0]
                for df in aggregated
            )
        )
        customers = bloom_filtered_join(
            as_of_tables.customers, get_changed_customers(day), "customer", "left_semi"
        )
        as_of_tables = as_of_tables.replacing(customers=customers)
        return written(
            build_order_mart(as_of_tables, day, _filter_live_as_of(candidates, day))
        )

    with ThreadPoolExecutor(max_workers) as pool:
        lazy_aggregates = _aggregate_by_event_months(tables, first, days[-1])
        aggregated = AggregatedLines(
            *pool.map(written, lazy_aggregates, (None, None, "ship_month"))
        )
        changes = written(
            _find_changed_customers(aggregated.shipments, days), partition_by="date"
        )
        builds = pool.map(build_for_date, days)
        mart = history[first].publish(next(builds), str(first))
        for day, rebuilt in zip(later_days, builds):
            unchanged = bloom_filtered_join(
                mart, get_changed_customers(day), "customer", "left_anti"
            )
            mart = history[day].publish(
                rebuilt.unionByName(_carry_forward(unchanged, day)), str(day)
            )


def _aggregate_by_event_months(
    tables: ShopTables, first: date, last: date
) -> AggregatedLines:
    """Aggregate lines by event month so they can be filtered as of any month end in the range.

    Cancelled and returned lines are included.
    """
    reversal_columns = ("cancel_dt", "return_dt")
    months = {
        "load_month": month_of(F.col("created_at").cast("date")),
        "undo_month": month_of(F.least(*reversal_columns).cast("date")),
    }
    null_reversals = dict.fromkeys(reversal_columns, F.lit(None).cast("timestamp_ntz"))
    lines = tables.order_lines.withColumns(months).withColumns(null_reversals)
    aggregated = aggregate_lines(lines, tables.goods_work, last, *_EVENT_MONTH_COLUMNS)
    in_sales_range = F.col("ship_date").between(
        current_period(first)[0], current_period(last)[1]
    )
    ship_month = month_of("ship_date").alias("ship_month")
    sales = aggregated.sales.filter(in_sales_range).select(
        *SALE_COLUMNS, *_EVENT_MONTH_COLUMNS, ship_month
    )
    return aggregated._replace(sales=sales)


def _filter_live_as_of(aggregated: AggregatedLines, day: date) -> AggregatedLines:
    """Filter event-month aggregates to lines live at month end `day`, as in `get_tables_as_of`."""
    is_loaded, is_ordered, is_reversed = (
        F.col(month) <= day for month in _EVENT_MONTH_COLUMNS
    )
    is_live = F.coalesce(is_loaded, F.lit(True)) & ~F.coalesce(
        is_reversed, F.lit(False)
    )
    return AggregatedLines(
        aggregated.shipments.filter(is_live).withColumn(
            "counts", F.col("counts") & is_ordered
        ),
        aggregate_order_flags(aggregated.orders.filter(is_live & is_ordered)),
        aggregated.sales.filter(
            is_live & is_ordered & F.col("ship_month").between(*current_period(day))
        ),
    )


def _find_changed_customers(shipments: DataFrame, days: list[date]) -> DataFrame:
    """Return the (`customer`, `date`) pairs to rebuild for every date after the first.

    A customer is rebuilt if one of their lines was loaded, ordered, cancelled, returned or aged out
    of the one-year window since the previous date, or counts toward the date's current sales.
    """

    def build_interval(previous_day: date, day: date) -> Column:
        names = ("since", "date", "ships_from", "ships_until")
        dates = (previous_day + timedelta(days=1), day, *current_period(day))
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, dates))
        )

    def is_in_interval(event_date: Column) -> Column:
        return event_date.between(F.col("since"), F.col("date"))

    is_loaded, is_ordered, is_reversed = (
        is_in_interval(F.col(month)) for month in _EVENT_MONTH_COLUMNS
    )
    is_aged_out = is_in_interval(F.date_add("order_date", rules.YEAR_DAYS + 1))
    ships_in_period = F.col("ship_date").between(
        F.col("ships_from"), F.col("ships_until")
    )
    is_current_sale = ships_in_period & (F.col("order_date") <= F.col("date"))
    intervals = F.array(*itertools.starmap(build_interval, itertools.pairwise(days)))
    return (
        shipments.select("*", F.inline(intervals))
        .filter(is_loaded | is_ordered | is_reversed | is_aged_out | is_current_sale)
        .select("customer", "date")
        .distinct()
    )


def _carry_forward(mart: DataFrame, day: date) -> DataFrame:
    """Carry mart rows forward to `day` for customers with no changes or current sales."""
    last_dates = {
        kind: F.date_sub("date", F.col(f"days_from_last_{kind}"))
        for kind in ("skincare", "make", "purchase")
    }
    return mart.withColumns(
        {
            **run_date_columns(day),
            **{
                f"days_from_last_{kind}": days_since(last_dates[kind], day)
                for kind in last_dates
            },
            "skincare_active": is_active(
                last_dates["skincare"], day, rules.SKINCARE_ACTIVE_DAYS
            ),
            "make_active": is_active(last_dates["make"], day, rules.MAKEUP_ACTIVE_DAYS),
            **dict.fromkeys((*MONTH_TOTALS, YEAR_TOTAL), F.lit(None).cast("double")),
            "order_count_in_a_month": F.lit(0).cast("long"),
        }
    )
