"""Maintain each customer's three coupon slots from a stream of issued coupons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.clock import today
from patronmart.plans.wallet import (
    EXPIRY_ORDER,
    SLOTS,
    pivot_slots,
    assign_slots,
    held_coupons,
)
from patronmart.sinks.keyed import KeyedTable
from patronmart.sources.tables import ShopTables, Source
from patronmart.streaming.job import StreamJob

SLOT_COLUMN_MAPPING = {
    "hb_coupon": ("birthday", "coupon"),
    "hb_coupon_expires_dt": ("birthday", "expires_dt"),
    "coupon_1": ("other_1", "coupon"),
    "coupon_expires_dt_1": ("other_1", "expires_dt"),
    "coupon_2": ("other_2", "coupon"),
    "coupon_expires_dt_2": ("other_2", "expires_dt"),
}


class NextCoupons(StreamJob):
    """Ranks each micro-batch together with the stored slots, which are the only state required.

    Coupons that rank outside the slots are discarded, so the result is valid for one as-of date
    only. A different date is rejected and requires a separate target.
    """

    NAME = "next_coupons"
    COLUMNS = ("coupon", "customer", "coupon_event", "expires_dt")

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = KeyedTable(
            spark,
            f"{self.folder}/customers",
            ["customer"],
            "customer string, hb_coupon string, hb_coupon_expires_dt date, coupon_1 string, "
            "coupon_expires_dt_1 date, coupon_2 string, coupon_expires_dt_2 date",
        )

    def writer(self, coupons: DataFrame, as_of: date) -> DataStreamWriter:
        self._hold_date(as_of)
        eligible_coupons = held_coupons(coupons, as_of).select(
            "customer", "kind", *EXPIRY_ORDER
        )
        return self._batch_writer(eligible_coupons, self._apply)

    def replaying(self, tables: ShopTables, as_of: date) -> DataStreamWriter:
        self._hold_date(as_of)
        return self.writer(
            self._replay("coupons", tables.coupons.select(*self.COLUMNS)), as_of
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        stored_slots = self.table.read(before=version, only=batch_df.select("customer"))
        candidates = batch_df.unionByName(_unpivot_slots(stored_slots))
        self.table.upsert(
            pivot_slots(assign_slots(candidates), SLOT_COLUMN_MAPPING), version
        )


def _unpivot_slots(df: DataFrame) -> DataFrame:
    """Unpivot the slot columns into one row per coupon."""
    slot_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            *[
                F.col(name).alias(field)
                for name, (column_slot, field) in SLOT_COLUMN_MAPPING.items()
                if column_slot == slot
            ],
        )
        for slot, (kind, _) in SLOTS.items()
    ]
    return df.select("customer", F.inline(F.array(*slot_structs))).filter(
        F.isnotnull("expires_dt")
    )


def stream_next_coupons(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream all coupons into the coupon slot table and return it."""
    return NextCoupons.catch_up(spark, source, target, as_of or today())
