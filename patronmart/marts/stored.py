"""Storage locations and snapshot labels for the marts under a target."""

from datetime import date

from pyspark.sql import SparkSession

from patronmart.sinks.keyed import KeyedTable
from patronmart.sinks.snapshot import SnapshotTable


def get_mart_table(
    spark: SparkSession, target: str, mart: str, grace: int = 0
) -> SnapshotTable:
    """Return a mart's table, which retains `grace` previous snapshots for in-flight readers."""
    return SnapshotTable(spark, f"{target}/{mart}", grace)


def get_stored_as_of_date(spark: SparkSession, target: str, mart: str) -> date | None:
    """Return the as-of date of a stored mart, or None if it has never been built."""
    version = get_mart_table(spark, target, mart).current()
    return date.fromisoformat(version.label.partition("_")[0]) if version else None


def build_label(as_of: date, lines_table: KeyedTable) -> str:
    """Build a purchase mart label from its date and the merged lines table's version, if any."""
    version = lines_table.current()
    return f"{as_of}_lines{version.number}" if version else str(as_of)
