"""Customer activity in skincare and makeup, using the same thresholds as the purchase mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.goods import is_makeup, is_skincare
from patronmart.operators.intervals import (
    build_calendar,
    sum_active_weights_by_day,
    merge_intervals,
)
from patronmart.plans.lines import lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import HISTORY_START, MAKEUP_ACTIVE_DAYS, SKINCARE_ACTIVE_DAYS
from patronmart.sources.tables import ShopTables, Source, open_tables

# Maps each kind to (order line predicate, days a customer stays active after a shipment).
ACTIVITY_KINDS = {
    "skincare": (is_skincare, SKINCARE_ACTIVE_DAYS),
    "make": (is_makeup, MAKEUP_ACTIVE_DAYS),
}


def activity_spells(tables: ShopTables, as_of: date, kinds: list[str]) -> DataFrame:
    """Return the spells (intervals of consecutive active days) per known customer and `kind`."""
    kind_labels = [F.when(ACTIVITY_KINDS[kind][0](), kind) for kind in kinds]
    active_days = F.coalesce(
        *[F.when(F.col("kind") == kind, ACTIVITY_KINDS[kind][1]) for kind in kinds]
    )
    shipments = (
        lines_with_goods(tables, as_of)
        .filter((F.col("ship_date") <= as_of) & F.isnotnull(F.coalesce(*kind_labels)))
        .select("customer", "ship_date", F.explode(F.array(*kind_labels)).alias("kind"))
        .filter(F.isnotnull("kind"))
        .distinct()
        .withColumns(
            {
                "start_date": F.col("ship_date"),
                "end_date": F.date_add("ship_date", active_days),
            }
        )
    )
    return merge_intervals(
        filter_known_customers(shipments, tables.customers), ["customer", "kind"]
    )


def daily_active_customers(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    since: date = HISTORY_START,
) -> DataFrame:
    """Count active, gained and lost customers per day for skincare and makeup."""
    as_of = as_of or today()
    kinds = list(ACTIVITY_KINDS)
    spells = activity_spells(open_tables(spark, source), as_of, kinds)
    calendar = build_calendar(spark, since, as_of).withColumn(
        "kind", F.explode(F.lit(kinds))
    )
    return sum_active_weights_by_day(
        spells.withColumn("active", F.lit(1)), calendar, ["kind"], ["active"]
    ).select(
        "kind",
        "calendar_date",
        "active",
        F.col("active_in").alias("gained"),
        F.col("active_out").alias("lost"),
    )


def skincare_activity_spells(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each customer's skincare activity spells and the idle days between them."""
    as_of = as_of or today()
    # Partitioning by kind as well lets this window reuse the shuffle that built the spells.
    spell_window = Window.partitionBy("customer", "kind").orderBy("run_no")
    return activity_spells(open_tables(spark, source), as_of, ["skincare"]).select(
        "customer",
        F.col("run_no").alias("spell_no"),
        "start_date",
        "end_date",
        F.col("pieces").alias("ship_days"),
        (F.datediff("start_date", F.lag("end_date").over(spell_window)) - 1).alias(
            "idle_days"
        ),
    )
