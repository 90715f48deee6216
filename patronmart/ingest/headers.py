"""Aggregate order lines into one row per order and flag orders that fail reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.functions.money import total
from patronmart.functions.orders import is_live
from patronmart.operators.joins import bloom_filtered_join
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import Source, open_tables

ORDERS = "order_headers"
REVIEW = "order_lines_for_review"

# Order-level columns, repeated on every line of the order.
_HEADER_COLUMNS = ("customer", "order_dt", "subtotal", "point_out", "total")


def order_headers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one row per order, plus a separate table with the lines of orders that need review.

    Header columns come from the order's most recently updated line. `finding` is the first match:
    `conflicting` if the header columns differ between lines, `incomplete` if the subtotal or an
    amount is null, `unbalanced` if the line total and subtotal differ by a yen or more, else `ok`.
    """
    target = target or new_scratch_folder(spark)
    lines = open_tables(spark, source).order_lines.filter(F.isnotnull("order_id"))
    header = F.struct(*_HEADER_COLUMNS)
    aggregated = lines.groupBy("order_id").agg(
        F.max_by(header, F.struct("updated_at", "id")).alias("latest"),
        (F.min(header) != F.max(header)).alias("disagrees"),
        F.count("*").alias("line_count"),
        F.count_if(is_live()).alias("live_lines"),
        F.count("amt").alias("amounts"),
        total("amt").alias("line_amount"),
    )
    subtotal = F.col("latest.subtotal")
    finding = (
        F.when(F.col("disagrees"), "conflicting")
        .when(
            subtotal.isNull() | (F.col("amounts") < F.col("line_count")), "incomplete"
        )
        .when(F.abs(F.col("line_amount") - subtotal) >= 1, "unbalanced")
        .otherwise("ok")
    )
    columns = ["order_id", "latest.*", "line_count", "live_lines", "line_amount"]
    orders = SnapshotTable(spark, f"{target}/{ORDERS}").publish(
        aggregated.select(*columns, finding.alias("finding"))
    )
    flagged = orders.filter(F.col("finding") != "ok").select("order_id", "finding")
    SnapshotTable(spark, f"{target}/{REVIEW}").publish(
        bloom_filtered_join(lines, flagged, "order_id")
    )
    return orders
