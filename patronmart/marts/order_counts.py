"""Purchase mart counts of orders that contain a line matching a given condition."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart import rules
from patronmart.clock import today
from patronmart.functions.goods import is_lotion, is_makeup, is_serum, is_skincare
from patronmart.functions.orders import delivery_number
from patronmart.marts.history import build_mart_rows
from patronmart.plans.lines import lines_with_goods
from patronmart.sources.tables import Source, open_tables


def order_count_conditions() -> dict[str, Column]:
    """Map each count column to the condition that at least one line of an order must meet."""
    product_class = F.col("product_kbn")
    product = F.col("product_name")
    is_moisture = F.col("category_line") == rules.MOISTURE_LINE
    return {
        "make_order_times": is_makeup(),
        "make_product_order_time": product_class == rules.FULL_SIZE_MAKEUP,
        "skincare_order_times": is_skincare(),
        "skincare_product_order_time": product_class == rules.FULL_SIZE_SKINCARE,
        "regular_times": delivery_number() > 0,
        "skin_mois_times": is_moisture & is_lotion(),
        "skin_seramu_times": is_moisture & is_serum(),
        "mat_found_times": product == rules.MATTE_FOUNDATION,
        "ground_night_times": product == rules.NIGHT_FOUNDATION,
    }


def order_counts(lines: DataFrame) -> DataFrame:
    """Count each customer's distinct orders for every condition.

    The conditions that an order meets are packed into a bitmask. Nine distinct aggregates would
    expand each line nine times, and sets of order IDs would grow without bound for a shared
    account.
    """
    return count_flagged_orders(aggregate_order_flags(with_condition_bitmask(lines)))


def with_condition_bitmask(lines: DataFrame) -> DataFrame:
    """Add a `passed` bitmask with one bit per condition. Lines with a null `order_id` get 0."""
    bitmask = sum(
        F.when(condition, 1 << n).otherwise(0)
        for n, condition in enumerate(order_count_conditions().values())
    )
    return lines.withColumn(
        "passed", F.when(F.isnotnull("order_id"), bitmask).otherwise(0)
    )


def aggregate_order_flags(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Combine the `passed` bitmasks with bitwise OR, grouped by order and any `extra_keys`."""
    return lines.groupBy("customer", "order_id", *extra_keys).agg(
        F.bit_or("passed").alias("passed")
    )


def count_flagged_orders(orders: DataFrame) -> DataFrame:
    """Count each customer's orders per condition. Expects one row per order."""
    bits = {
        name: F.bit_get("passed", F.lit(n))
        for n, name in enumerate(order_count_conditions())
    }
    return orders.groupBy("customer").agg(
        *[F.sum(bit).alias(name) for name, bit in bits.items()]
    )


def distinct_order_counts(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count each customer's orders with makeup, skincare, subscriptions and four key products."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    return build_mart_rows(order_counts(lines_with_goods(tables, as_of)), tables)
