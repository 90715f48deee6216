"""The coupon mart: every customer row with its next birthday coupon and next two other coupons."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.marts.stored import get_mart_table
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.masters import filter_known_customers
from patronmart.plans.wallet import (
    EXPIRY_ORDER,
    pivot_slots,
    assign_slots,
    held_coupons,
)
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import export_parquet
from patronmart.sources.tables import ShopTables, Source, open_tables

COUPON_MART = "agg_coupon_customers"

PROFILE_COLUMNS = (
    "guid customer line_id birth skin_type skin_trouble point expires_dt".split()
)

# The column name template for each slot, and the coupon fields included in the mart.
_SLOT_NAME_TEMPLATES = {
    "birthday": "hb_coupon_{}",
    "other_1": "coupon_{}_1",
    "other_2": "coupon_{}_2",
}
_COUPON_FIELDS = ("coupon_event_name", "s_dt", "expires_dt", "used")
COUPON_COLUMN_LAYOUT = {
    template.format(field.removeprefix("coupon_")): (slot, field)
    for slot, template in _SLOT_NAME_TEMPLATES.items()
    for field in _COUPON_FIELDS
}

# Break ties on every output field so that rebuilds are deterministic.
MART_SORT_ORDER = (*EXPIRY_ORDER, "coupon_event_name", "s_dt", "used")


def build_coupon_mart(tables: ShopTables, as_of: date) -> DataFrame:
    """Build the coupon mart lazily, with one scan of the coupons and one join to the customers."""
    slots = pivot_slots(
        assign_slots(held_coupons(tables.coupons, as_of), MART_SORT_ORDER),
        COUPON_COLUMN_LAYOUT,
    )
    return skew_safe_join(tables.customers, slots, "customer", "left").select(
        *PROFILE_COLUMNS, *COUPON_COLUMN_LAYOUT
    )


def publish_coupon_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date | None = None,
    grace: int = 0,
) -> DataFrame:
    """Replace the stored coupon mart under `target`. `as_of` defaults to today."""
    as_of = as_of or today()
    mart = build_coupon_mart(open_tables(spark, source), as_of)
    return get_mart_table(spark, target, COUPON_MART, grace).publish(
        mart, as_of.isoformat()
    )


def coupon_customer_mart(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build and publish the coupon mart, and return the stored table.

    Coupons are included until they expire, even if already used or not yet valid.
    """
    return publish_coupon_mart(
        spark, source, target or new_scratch_folder(spark), as_of
    )


def coupon_mart_changes(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Export the coupon slots that change overnight, so the messaging tool receives only the delta.

    A slot can only change when a coupon of the same customer and kind expires on `as_of`, so only
    those groups are ranked. The output overwrites any earlier run in the next day's folder.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    coupons = held_coupons(tables.coupons, as_of)
    is_expiring = F.col("expires_dt") == as_of
    affected_keys = coupons.filter(is_expiring).select("customer", "kind").distinct()
    sides = F.when(is_expiring, F.lit(["old"])).otherwise(F.lit(["old", "new"]))
    coupons_by_side = skew_safe_join(
        coupons, affected_keys, ["customer", "kind"]
    ).withColumn("side", F.explode(sides))
    changed_slots = (
        assign_slots(coupons_by_side, per=("customer", "side"))
        .groupBy("customer", "slot")
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.struct(*EXPIRY_ORDER))).alias(
                    side
                )
                for side in ("old", "new")
            ]
        )
        .filter(~F.equal_null("old", "new"))
    )
    changes = filter_known_customers(changed_slots, tables.customers).select(
        "customer",
        "slot",
        F.col("old.coupon").alias("old_coupon"),
        F.col("new.coupon").alias("new_coupon"),
        F.col("new.expires_dt").alias("new_expires_dt"),
    )
    output_path = f"{target or new_scratch_folder(spark)}/coupon_mart_changes/{as_of + timedelta(days=1)}"
    return export_parquet(changes, output_path)
