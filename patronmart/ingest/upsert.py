"""Upsert change messages, each holding a full row image, into a stored copy of the order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.functions.orders import line_version
from patronmart.operators.joins import bloom_filtered_join
from patronmart.operators.ranking import first_per_key
from patronmart.sinks.keyed import DELETED, KeyedTable
from patronmart.sinks.scratch import new_scratch_folder, written
from patronmart.sources.tables import Source, open_tables

MAIN_COLUMNS = (
    "id order_id customer goods regular_sales order_dt ship_dt cancel_dt return_dt qty price "
    "status updated_at outcome"
).split()


def as_baseline_lines(order_lines: DataFrame) -> DataFrame:
    """Add a null `update_seq` so that any update with the same timestamp takes precedence."""
    return order_lines.withColumn("update_seq", F.lit(None).cast("long"))


def select_newer_updates(
    updates: DataFrame, lines: KeyedTable, before: int | None = None
) -> DataFrame:
    """Return each line's latest update if newer than the stored row, which is added as `stored`.

    `stored` is null for a new line. Duplicate and stale messages are dropped, so the result does
    not depend on message order or batching.
    """
    latest_updates = first_per_key(
        updates, ["id"], [F.desc("updated_at"), F.desc("update_seq")]
    )
    stored = lines.read(before, only=updates.select("id")).select(
        "id", F.struct("*").alias("stored"), line_version().alias("stored_version")
    )
    is_newer = F.isnull("stored_version") | (line_version() > F.col("stored_version"))
    return (
        latest_updates.join(stored, "id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def merged_lines_table(order_lines: DataFrame, target: str) -> KeyedTable:
    """Return the table of current order lines under `target`. The table may not exist yet."""
    schema = _mark_as_kept(order_lines).schema.toNullable()
    return KeyedTable(
        order_lines.sparkSession, f"{target}/current_order_lines", ["id"], schema
    )


def sync_order_lines_table(order_lines: DataFrame, target: str) -> KeyedTable:
    """Seed the merged table from `order_lines`, or sync it if it already exists, and return it."""
    lines = merged_lines_table(order_lines, target)
    if lines.current() is None:
        lines.seed(_mark_as_kept(order_lines))
    else:
        merge_source(lines, order_lines)
    return lines


def merge_source(lines: KeyedTable, order_lines: DataFrame) -> DataFrame:
    """Merge source table changes and return the changed rows with their `previous_customer`.

    Lines not overwritten by a message mirror the source, including deletes. A version from a
    message is kept until the source has a newer one. Only ids, timestamps and hashes are compared.
    """
    row_hash = F.xxhash64(F.struct(*order_lines.columns).cast("string")).alias("digest")
    stored_state = F.struct("updated_at", row_hash, "outcome", "customer").alias("old")
    source_state = F.struct("updated_at", row_hash).alias("new")
    old, new = F.col("old"), F.col("new")
    is_newer = F.struct(new.updated_at) > F.struct(old.updated_at)
    is_from_source = old.outcome == "kept"
    action = (
        F.when(new.isNull(), F.when(is_from_source, "remove"))
        .when(
            old.isNull() | is_newer | is_from_source & (old.digest != new.digest),
            "load",
        )
        .when(old.outcome == "inserted", "relabel")
    )
    actions = written(
        lines.read()
        .select("id", stored_state)
        .join(order_lines.select("id", source_state), "id", "full")
        .select("id", action.alias("action"), old.customer.alias("previous_customer"))
        .filter(F.isnotnull("action"))
    )
    is_load = F.col("action") == "load"
    removed_or_relabelled = lines.read(only=actions.filter(~is_load).select("id")).join(
        actions, "id"
    )
    changes = written(
        bloom_filtered_join(_mark_as_kept(order_lines), actions.filter(is_load), "id")
        .unionByName(removed_or_relabelled.withColumn("outcome", F.lit("updated")))
        .withColumn(DELETED, F.col("action") == "remove")
    )
    if not changes.isEmpty():
        lines.upsert(changes, lines.next_number())
    return changes


def get_changed_lines(lines: KeyedTable, updates: DataFrame) -> DataFrame:
    """Return the rows `updates` would upsert into the merged table, with `previous_customer`."""
    outcome = F.when(F.col("stored.outcome") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        select_newer_updates(updates, lines)
        .withColumns(
            {"outcome": outcome, "previous_customer": F.col("stored.customer")}
        )
        .drop("stored")
    )


def merge_updates(lines: KeyedTable, updates: DataFrame) -> None:
    """Upsert a batch of update messages, writing only the changed lines."""
    lines.upsert(get_changed_lines(lines, updates), lines.next_number())


def order_lines_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge new order lines and updates into the stored table and return its main columns.

    `outcome` records whether a line was kept as loaded, updated, or inserted by a message.
    """
    tables = open_tables(spark, source)
    tables.check("order_lines", "order_updates")
    lines = sync_order_lines_table(
        tables.order_lines, target or new_scratch_folder(spark)
    )
    merge_updates(lines, tables.order_updates)
    lines.compact()
    return lines.read().select(MAIN_COLUMNS)


def _mark_as_kept(order_lines: DataFrame) -> DataFrame:
    return as_baseline_lines(order_lines).withColumn("outcome", F.lit("kept"))
