"""Intermediate steps from issued coupons to the three slots of the coupon mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.coupons import BIRTHDAY, OTHER
from patronmart.marts.coupon_mart import MART_SORT_ORDER
from patronmart.plans.wallet import rank_coupons, assign_slots, held_coupons
from patronmart.sources.tables import Source, open_tables


def unexpired_coupons(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the coupons eligible for a slot, with their sort columns."""
    as_of = as_of or today()
    return held_coupons(open_tables(spark, source).coupons, as_of).select(
        "customer", "kind", *MART_SORT_ORDER
    )


def _coupons_of_kind(
    spark: SparkSession, source: Source, as_of: date, kind: str
) -> DataFrame:
    return unexpired_coupons(spark, source, as_of).filter(F.col("kind") == kind)


def ranked_birthday_coupons(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank each customer's birthday coupons by the mart's sort order."""
    as_of = as_of or today()
    return rank_coupons(
        _coupons_of_kind(spark, source, as_of, BIRTHDAY), MART_SORT_ORDER
    )


def ranked_other_coupons(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Rank each customer's non-birthday coupons by the mart's sort order."""
    as_of = as_of or today()
    return rank_coupons(_coupons_of_kind(spark, source, as_of, OTHER), MART_SORT_ORDER)


def birthday_slot(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the coupon assigned to each customer's birthday slot."""
    as_of = as_of or today()
    return assign_slots(
        _coupons_of_kind(spark, source, as_of, BIRTHDAY), MART_SORT_ORDER
    ).drop("kind", "place")


def other_slots(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the coupons assigned to each customer's two non-birthday slots."""
    as_of = as_of or today()
    return assign_slots(
        _coupons_of_kind(spark, source, as_of, OTHER), MART_SORT_ORDER
    ).drop("kind", "place")
