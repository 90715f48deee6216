"""Master tables prepared for joins. Their keys are not assumed to be unique.

Joins to master tables use no broadcast hints. Spark broadcasts tables under the session's
broadcast threshold, such as the product master, and shuffles the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.functions.goods import goods_type
from patronmart.operators.joins import skew_safe_join


def typed_goods(goods_work: DataFrame) -> DataFrame:
    """Add `goods_type` to every row of the product master."""
    return goods_work.withColumn("goods_type", goods_type())


def goods_codes(goods_work: DataFrame) -> DataFrame:
    """Count product master rows per goods code as `goods_rows`."""
    return goods_work.groupBy("goods").agg(F.count("*").alias("goods_rows"))


def goods_categories(goods_work: DataFrame) -> DataFrame:
    """Return the distinct non-null (goods, category_medium) pairs in the product master."""
    return goods_work.select("goods", "category_medium").dropna().distinct()


def customer_codes(customers: DataFrame) -> DataFrame:
    """Count customer master rows per customer code as `customer_rows`."""
    return customers.groupBy("customer").agg(F.count("*").alias("customer_rows"))


def filter_known_customers(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose customer is in the customer master, and add `customer_rows`.

    Callers pre-aggregate to a few rows per customer, then multiply sums by `customer_rows`. This
    is equivalent to joining every line to the master, but avoids shuffling all lines of a shared
    account to one task.
    """
    return summary.join(customer_codes(customers), "customer")


def contract_starts(subscriptions: DataFrame) -> DataFrame:
    """Return the earliest `create_dt` of each dated subscription as `regular_contract_date`."""
    dated = subscriptions.dropna(subset=["regular_sales", "create_dt"])
    return dated.groupBy("regular_sales").agg(
        F.min("create_dt").alias("regular_contract_date")
    )


def with_contract_start(
    lines: DataFrame, subscriptions: DataFrame, scatter_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Add `regular_contract_date`, which is null for lines without a dated subscription.

    Most lines have no subscription, so null join keys are salted with `scatter_by` to avoid skew.
    """
    return skew_safe_join(
        lines,
        contract_starts(subscriptions),
        "regular_sales",
        "left",
        scatter_by=scatter_by,
    )
