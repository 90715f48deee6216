"""Customer purchase journeys across goods types, and product affinity by skin concern."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.text import comma_list, is_non_empty
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.days import customer_date_window, purchase_days
from patronmart.plans.lines import lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import TOP_RANK
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import ShopTables, Source, open_tables

PATH_STEPS = {"first_goods_type": 1, "second_goods_type": 2, "third_goods_type": 3}


def _purchase_days_with_types(tables: ShopTables, as_of: date) -> DataFrame:
    """Return known customers' purchase days, each with a small array of distinct goods `types`."""
    days = purchase_days(
        lines_with_goods(tables, as_of), F.collect_set("goods_type").alias("types")
    )
    return filter_known_customers(days, tables.customers)


def _explode_with_total(array_col: str) -> Column:
    """Explode an array, adding a null row that serves as the grouping key for the total."""
    return F.explode(F.array_append(array_col, F.lit(None).cast("string")))


def category_transitions(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count transitions between goods types on each customer's consecutive purchase days.

    Of the `from_type` purchase days that have a next purchase day, `share` is the fraction
    followed by `to_type`.
    """
    as_of = as_of or today()
    from_type_total = F.when(F.isnull("to_type"), F.col("moves"))
    return (
        _purchase_days_with_types(open_tables(spark, source), as_of)
        .select(
            "customer",
            "types",
            F.lead("types").over(customer_date_window()).alias("next_types"),
        )
        .withColumn("to_type", _explode_with_total("next_types"))
        .withColumn("from_type", F.explode("types"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer").alias("customer_count"),
        )
        .withColumn(
            "share",
            F.col("moves")
            / F.max(from_type_total).over(Window.partitionBy("from_type")),
        )
        .filter(F.isnotnull("to_type"))
    )


def first_three_purchase_paths(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count total and F4 customers by the goods types of their first three purchase days."""
    as_of = as_of or today()
    rank = F.col("order_rank")
    type_list = comma_list(F.col("types"))
    return (
        _purchase_days_with_types(open_tables(spark, source), as_of)
        .filter(rank <= TOP_RANK)
        .groupBy("customer")
        .agg(
            F.max(rank).alias("order_rank"),
            *[
                F.max(F.when(rank == n, type_list)).alias(name)
                for name, n in PATH_STEPS.items()
            ],
        )
        .groupBy(*PATH_STEPS)
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(rank == TOP_RANK).alias("reached_f4"),
        )
    )


def skin_trouble_affinity(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute the affinity between customers' skin concerns and the product lines they buy.

    Only customers with both a concern and a purchased product line are included. `share` is the
    fraction of customers with a concern who buy the line, and `lift` is its ratio to the baseline
    share across all included customers.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    skin_concerns = (
        tables.customers.select(
            "customer", F.explode(F.split("skin_trouble", ",")).alias("piece")
        )
        .select("customer", F.trim("piece").alias("trouble"))
        .filter(is_non_empty("trouble"))
        .withColumn("trouble", F.explode(F.array("trouble", F.lit(None))))
        .distinct()
    )
    product_lines = (
        lines_with_goods(tables, as_of)
        .filter(F.isnotnull("category_line"))
        .groupBy("customer")
        .agg(F.collect_set("category_line").alias("product_lines"))
    )
    # A null concern or product line means "any", so one aggregation also yields marginal totals.
    counts = checkpoint(
        skew_safe_join(skin_concerns, product_lines, "customer")
        .withColumn("category_line", _explode_with_total("product_lines"))
        .groupBy("trouble", "category_line")
        .agg(F.count("*").alias("customer_count"))
    )
    totals = (
        counts.filter(F.isnull("category_line"))
        .drop("category_line")
        .toDF("trouble", "size")
    )
    shares = (
        skew_safe_join(
            counts.filter(F.isnotnull("category_line")),
            totals,
            "trouble",
            null_safe=True,
        )
        .withColumn("share", F.col("customer_count") / F.col("size"))
        .drop("size")
    )
    baseline = shares.filter(F.isnull("trouble")).select(
        "category_line", F.col("share").alias("usual")
    )
    return (
        skew_safe_join(shares.filter(F.isnotnull("trouble")), baseline, "category_line")
        .withColumn("lift", F.col("share") / F.col("usual"))
        .drop("usual")
    )
