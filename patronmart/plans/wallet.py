"""Customer wallets of unexpired coupons, and the three coupon slots displayed in messages."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.functions.coupons import BIRTHDAY, OTHER, coupon_kind, is_unexpired
from patronmart.operators.ranking import top_n_per_key, with_exclusive_running_sum

# Maps each slot name to (coupon kind, rank within that kind).
SLOTS = {"birthday": (BIRTHDAY, 1), "other_1": (OTHER, 1), "other_2": (OTHER, 2)}

EXPIRY_ORDER = ("expires_dt", "coupon")


def held_coupons(coupons: DataFrame, as_of: date) -> DataFrame:
    """Return customer-held coupons unexpired on `as_of`, with their `kind`. Keeps duplicates."""
    wallet = coupons.filter(F.isnotnull("customer") & is_unexpired(as_of))
    return wallet.withColumn("kind", coupon_kind())


def rank_coupons(wallet: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based `row_no` per customer and kind, sorted by `order_by` with nulls last.

    Ranking is distributed across tasks to handle skew from shared accounts.
    """
    ordering = [F.asc_nulls_last(name) for name in order_by]
    ranked = with_exclusive_running_sum(
        wallet, ["customer", "kind"], ordering, F.lit(1), "row_no"
    )
    return ranked.withColumn("row_no", F.col("row_no") + 1)


def assign_slots(
    wallet: DataFrame,
    order_by: Sequence[str] = EXPIRY_ORDER,
    per: Sequence[str] = ("customer",),
) -> DataFrame:
    """Assign a `slot` to the top coupons by `order_by` (nulls last) and drop the rest."""
    max_rank = max(rank for _, rank in SLOTS.values())
    ordering = [F.asc_nulls_last(name) for name in order_by]
    kind, rank = F.col("kind"), F.col("place")
    slot = F.coalesce(
        *[F.when((kind == k) & (rank == r), name) for name, (k, r) in SLOTS.items()]
    )
    top_coupons = top_n_per_key(wallet, [*per, "kind"], ordering, max_rank)
    return top_coupons.withColumn("slot", slot).filter(F.isnotnull("slot"))


def pivot_slots(
    slots: DataFrame, column_mapping: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per customer. `column_mapping` maps each output column to (slot, field)."""
    return slots.groupBy("customer").agg(
        *[
            F.max(F.when(F.col("slot") == slot, F.col(field))).alias(name)
            for name, (slot, field) in column_mapping.items()
        ]
    )


def coupon_validity_intervals(coupons: DataFrame) -> DataFrame:
    """Return customer-held campaign coupons with a non-empty [start_date, end_date] interval."""
    intervals = coupons.withColumnsRenamed(
        {"s_dt": "start_date", "expires_dt": "end_date"}
    )
    campaign_coupons = intervals.filter(
        F.isnotnull("customer") & F.isnotnull("coupon_event")
    )
    return campaign_coupons.filter(F.col("start_date") <= F.col("end_date"))


def covered_periods(coupons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's coupon validity intervals into `periods`, at most one per start date."""
    return (
        coupon_validity_intervals(coupons)
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("start_date", "end_date")).alias("periods"))
    )
