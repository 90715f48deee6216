"""Order line deduplication and customer identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.money import AMOUNT
from patronmart.functions.text import is_non_empty
from patronmart.operators.components import connected_components
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import customer_lines
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import Source, open_tables

LINE_KEY = ["sales", "detail"]
IDENTIFIERS = ["guid", "line_id"]


def find_duplicate_lines(order_lines: DataFrame) -> DataFrame:
    """Return all but the latest row per sale and line number, by `updated_at` and then `id`."""
    keyed_lines = order_lines.dropna(subset=LINE_KEY)
    duplicate_keys = (
        keyed_lines.groupBy(LINE_KEY)
        .agg(
            F.max(F.struct("updated_at", "id"))["id"].alias("kept_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    gross = (F.col("price") * F.col("qty")).cast(AMOUNT)
    return (
        skew_safe_join(keyed_lines, duplicate_keys, LINE_KEY)
        .filter(F.col("id") != F.col("kept_id"))
        .select("id", "customer", "kept_id", "copies", gross.alias("gross"))
    )


def reimported_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the duplicate and the deduplicated order lines, and return the duplicates.

    Duplicates are detected on a narrow projection. The wide rows are only anti-joined on `id`,
    which is unique and so cannot be skewed.
    """
    target = target or new_scratch_folder(spark)
    lines = open_tables(spark, source).order_lines
    duplicates = SnapshotTable(spark, f"{target}/reimported_lines").publish(
        find_duplicate_lines(lines)
    )
    deduplicated = lines.join(duplicates.select("id"), "id", "left_anti")
    SnapshotTable(spark, f"{target}/unique_order_lines").publish(deduplicated)
    return duplicates


def identity_links(customers: DataFrame) -> DataFrame:
    """Build edges from each customer code to the smallest code with the same identifier.

    A star graph per identifier gives the same components as all pairs, with one edge per row.
    """
    join_keys = ["field", "identifier"]
    identifiers = customers.unpivot("customer", IDENTIFIERS, *join_keys).filter(
        is_non_empty("identifier")
    )
    hubs = (
        identifiers.groupBy(join_keys)
        .agg(F.min("customer").alias("neighbour"), F.max("customer").alias("greatest"))
        .filter(F.col("neighbour") != F.col("greatest"))
    )
    return skew_safe_join(identifiers, hubs, join_keys).select(
        F.col("customer").alias("node"), "neighbour"
    )


def customer_identity_groups(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Group customer codes by person and count each person's distinct purchase days.

    Codes belong to the same person if shared login or messaging ids connect them transitively.
    Each group is identified by its smallest code.
    """
    as_of = as_of or today()
    tables = open_tables(spark, source)
    components = connected_components(identity_links(tables.customers)).toDF(
        "customer", "component"
    )

    def with_person_id(df: DataFrame) -> DataFrame:
        person_id = F.coalesce("component", "customer")
        return skew_safe_join(df, components, "customer", "left").withColumn(
            "person", person_id
        )

    identities = with_person_id(tables.customers.select("customer").distinct())
    groups = components.groupBy(F.col("component").alias("person")).agg(
        F.min("customer").alias("smallest"), F.count("*").alias("size")
    )
    days = (
        customer_lines(tables.order_lines, as_of)
        .select("customer", "order_date")
        .distinct()
    )
    day_counts = (
        with_person_id(days)
        .groupBy("person")
        .agg(F.count_distinct("order_date").alias("days"))
    )
    return skew_safe_join(
        skew_safe_join(identities, groups, "person", "left"),
        day_counts,
        "person",
        "left",
    ).select(
        "customer",
        F.coalesce("smallest", "customer").alias("group_customer"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.zeroifnull("days").alias("group_order_times"),
    )
