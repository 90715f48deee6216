"""Mart maintenance between full builds: incremental updates and change detection."""

import functools
import hashlib
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.ingest.upsert import get_changed_lines, merge_source, merged_lines_table
from patronmart.marts.backfill import get_tables_as_of
from patronmart.marts.coupon_mart import COUPON_MART, publish_coupon_mart
from patronmart.marts.order_mart import (
    PREVIOUS_SEGMENTS,
    DEFAULT_SEGMENT,
    ORDER_MART,
    build_order_mart,
    publish_order_mart,
)
from patronmart.marts.refresh import refresh
from patronmart.marts.stored import build_label, get_stored_as_of_date, get_mart_table
from patronmart.operators.joins import split_by_bloom_filter, bloom_filtered_join
from patronmart.sinks.scratch import new_scratch_folder, written
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.schemas import REQUIRED_COLUMNS
from patronmart.sources.tables import Source, open_tables


def patched_order_mart(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
    grace: int = 0,
) -> DataFrame:
    """Upsert new lines and order updates into the stored lines, and update the mart incrementally.

    A mart row depends only on its own customer's lines, so only the current and previous customers
    of changed lines are recomputed; master data changes wait for the next refresh. The mart's
    label records the version of the lines it was built from. A mart that is missing, has an
    earlier date or is out of sync (e.g. after a failure) is first rebuilt in full.
    """
    target = target or new_scratch_folder(spark)
    as_of = _resolve_mart_date(spark, target, as_of)
    tables = open_tables(spark, source)
    lines_table = merged_lines_table(tables.order_lines, target)
    mart = get_mart_table(spark, target, ORDER_MART, grace)
    changes = []
    if (
        lines_table.current()
        and mart.current()
        and mart.current().label == build_label(as_of, lines_table)
    ):
        changes.append(merge_source(lines_table, tables.order_lines))
    else:
        publish_order_mart(spark, tables, target, as_of, grace, patchable=True)
    changes.append(written(get_changed_lines(lines_table, tables.order_updates)))
    lines_table.upsert(changes[-1], lines_table.next_number())

    customer_col = F.explode(F.array("customer", "previous_customer")).alias("customer")
    customer_dfs = [df.select(customer_col) for df in changes]
    affected_keys = written(functools.reduce(DataFrame.union, customer_dfs).distinct())
    # The Bloom filter avoids a shuffle. The join to the filtered master drops its false positives.
    candidate_lines, _ = split_by_bloom_filter(
        lines_table.read().select(REQUIRED_COLUMNS["order_lines"]),
        affected_keys,
        "customer",
    )
    affected_customers = bloom_filtered_join(
        tables.customers, affected_keys, "customer", "left_semi"
    )
    rebuilt_rows = build_order_mart(
        tables.replacing(
            order_lines=written(candidate_lines), customers=affected_customers
        ),
        as_of,
    )
    unchanged_rows = bloom_filtered_join(
        mart.read(), affected_keys, "customer", "left_anti"
    )
    patched_mart = mart.publish(
        rebuilt_rows.unionByName(unchanged_rows), build_label(as_of, lines_table)
    )
    lines_table.compact()
    return patched_mart


def order_mart_changes(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Find customers whose campaign segment changed since the previous mart, to trigger messages.

    A segment is the frequency rank and two activity flags; customers not in the mart are F0. The
    stored mart is compared with the segments archived when it replaced an earlier date's mart, so
    cancellations, returns and late-arriving lines are all captured. If there is no archive, the
    previous day is built from the tables as of that day. The changes are stored by date.
    """
    target = target or new_scratch_folder(spark)
    as_of = _resolve_mart_date(spark, target, as_of)
    tables = open_tables(spark, source)
    if get_stored_as_of_date(spark, target, ORDER_MART) != as_of:
        publish_order_mart(spark, tables, target, as_of)
    if (get_stored_as_of_date(spark, target, PREVIOUS_SEGMENTS) or as_of) >= as_of:
        previous_day = as_of - timedelta(days=1)
        segments = build_order_mart(
            get_tables_as_of(tables, previous_day), previous_day
        ).select("customer", *DEFAULT_SEGMENT)
        get_mart_table(spark, target, PREVIOUS_SEGMENTS).publish(
            segments, str(previous_day)
        )

    def read_segments(mart: str, side: str) -> DataFrame:
        mart_df = get_mart_table(spark, target, mart).read()
        return mart_df.select("customer", F.struct(*DEFAULT_SEGMENT).alias(side))

    default_segment = F.struct(
        *(F.lit(value).alias(name) for name, value in DEFAULT_SEGMENT.items())
    )
    sides = ("old", "new")
    changes = (
        read_segments(PREVIOUS_SEGMENTS, "old")
        .join(read_segments(ORDER_MART, "new"), "customer", "full")
        .withColumns({side: F.coalesce(side, default_segment) for side in sides})
        .filter(F.col("old") != F.col("new"))
        .select(
            "customer",
            *[F.col(s)[f].alias(f"{s}_{f}") for f in DEFAULT_SEGMENT for s in sides],
        )
    )
    return SnapshotTable(spark, f"{target}/order_mart_changes/{as_of}").publish(changes)


def run_daily_publishes(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the three daily publish steps, and capture what the mart views return after each.

    The steps are the full refresh, the incremental order update, and the next day's coupon mart.
    Results are queried in plain SQL from the views in `database`, whose name is derived from
    `target` by default.
    """
    as_of, target = as_of or today(), target or new_scratch_folder(spark)
    database = database or f"marts_{hashlib.sha256(target.encode()).hexdigest()[:12]}"
    tables = open_tables(spark, source)
    publish_steps = [
        lambda: refresh(spark, tables, target, as_of, database),
        lambda: patched_order_mart(spark, tables, as_of, target),
        lambda: publish_coupon_mart(spark, tables, target, as_of + timedelta(days=1)),
    ]
    query = """
        SELECT :publish_no AS publish_no, customer, order_times, total_in_a_month,
            hb_coupon_expires_dt, coupon_expires_dt_1
        FROM (
            SELECT DISTINCT customer, hb_coupon_expires_dt, coupon_expires_dt_1
            FROM IDENTIFIER(:coupons)
        )
        LEFT JOIN IDENTIFIER(:purchases) USING (customer)
    """
    view_names = {
        "coupons": f"{database}.{COUPON_MART}",
        "purchases": f"{database}.{ORDER_MART}",
    }
    results = []
    for publish_no, publish in enumerate(publish_steps, 1):
        publish()
        results.append(
            written(spark.sql(query, view_names | {"publish_no": publish_no}))
        )
    return functools.reduce(DataFrame.union, results)


def _resolve_mart_date(spark: SparkSession, target: str, as_of: date | None) -> date:
    """Return `as_of`, defaulting to the stored mart's date, then today. Reject a rollback."""
    stored_date = get_stored_as_of_date(spark, target, ORDER_MART)
    if as_of and stored_date and as_of < stored_date:
        raise ValueError(
            f"{ORDER_MART} is stored as of {stored_date}, which is later than {as_of}"
        )
    return as_of or stored_date or today()
