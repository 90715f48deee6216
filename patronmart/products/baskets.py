"""Market basket analysis to identify candidates for product bundles and kits."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.operators.itemsets import (
    frequent_pairs,
    frequent_itemsets,
    build_baskets,
)
from patronmart.plans.lines import sold_lines
from patronmart.sources.tables import ShopTables, Source, open_tables

MIN_BASKETS = 5


def _order_baskets(tables: ShopTables, as_of: date, min_baskets: int) -> DataFrame:
    lines = sold_lines(tables.order_lines, as_of).select("order_id", "goods").dropna()
    return build_baskets(lines.toDF("basket", "item"), min_baskets)


def basket_pairs(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find pairs of goods in at least `min_baskets` orders, with lift and confidence both ways."""
    as_of = as_of or today()
    baskets = _order_baskets(open_tables(spark, source), as_of, min_baskets)
    order_count = baskets.count()
    pair_support = F.col("together")
    return frequent_pairs(baskets, min_baskets).select(
        F.col("a").alias("goods_a"),
        F.col("b").alias("goods_b"),
        pair_support.alias("basket_count"),
        (pair_support / F.col("support_a")).alias("confidence_ab"),
        (pair_support / F.col("support_b")).alias("confidence_ba"),
        (pair_support / F.col("support_a") * order_count / F.col("support_b")).alias(
            "lift"
        ),
    )


def frequent_goods_sets(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    min_baskets: int = MIN_BASKETS,
    support_denominator: int = 2000,
) -> DataFrame:
    """Find all frequent itemsets of two or more goods.

    Each must appear in at least `min_baskets` orders and at least `1 / support_denominator` of all
    orders.
    """
    as_of = as_of or today()
    baskets = _order_baskets(open_tables(spark, source), as_of, min_baskets)
    order_count = baskets.count()
    return frequent_itemsets(
        baskets, max(min_baskets, math.ceil(order_count / support_denominator))
    ).select(
        F.array_join("items", ",").alias("goods_set"),
        F.size("items").alias("set_size"),
        F.col("together").alias("basket_count"),
        "maximal",
    )
