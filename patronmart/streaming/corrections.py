"""Maintain customer totals from updates that cancel, restore, move or insert order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.functions.money import total
from patronmart.functions.orders import is_live, line_version
from patronmart.ingest.upsert import as_baseline_lines, select_newer_updates
from patronmart.plans.lines import priced_lines
from patronmart.sinks.keyed import DELETED, KeyedTable
from patronmart.sinks.scratch import written
from patronmart.sources.tables import ShopTables, Source
from patronmart.streaming.feeds import HistoryChanged
from patronmart.streaming.job import StreamJob

_CONTRIBUTION_SCHEMA = (
    "struct<customer: string, order_date: date, value: decimal(38,2)>"
)


class OrderCorrections(StreamJob):
    """Applies each line's latest update by retracting its old contribution and adding the new one.

    One table stores each line's current (`adds`) and previous (`replaces`) contribution. The other
    stores customer totals with a breakdown by order date, so an update never has to read the
    customer's other lines.
    """

    NAME = "order_corrections"
    COLUMNS = tuple(
        "update_seq id updated_at customer order_dt cancel_dt return_dt price qty".split()
    )

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.lines = KeyedTable(
            spark,
            f"{self.folder}/lines",
            ["id"],
            "id bigint, updated_at timestamp_ntz, update_seq bigint, "
            f"adds {_CONTRIBUTION_SCHEMA}, replaces {_CONTRIBUTION_SCHEMA}",
        )
        self.table = KeyedTable(
            spark,
            f"{self.folder}/customers",
            ["customer"],
            "customer string, line_count bigint, order_times bigint, net_sales decimal(38,2), "
            "days array<struct<order_date: date, lines: bigint, value: decimal(38,2)>>",
        )

    def start_from(self, order_lines: DataFrame) -> None:
        """Seed the baseline lines and totals, unless they are already initialized."""
        self.lines.seed(_to_contributions(as_baseline_lines(order_lines)))
        self.table.seed(
            _aggregate_entries(_to_signed_entries(self.lines.read(before=1), "adds", 1))
        )

    def writer(self, order_updates: DataFrame) -> DataStreamWriter:
        return self._batch_writer(
            _to_contributions(order_updates), self._apply, self.lines
        )

    def replaying(self, tables: ShopTables) -> DataStreamWriter:
        """Replay updates, plus lines added or changed since seeding (with a null `update_seq`)."""
        updates = tables.order_updates.select(*self.COLUMNS)
        if self.lines.current():
            source_lines = as_baseline_lines(tables.order_lines)
            newer_lines = source_lines.join(
                self._newer_ids(source_lines), "id", "left_semi"
            )
            updates = updates.union(newer_lines.select(*self.COLUMNS))
        self.start_from(tables.order_lines)
        return self.writer(self._replay("order_updates", updates, partial=True))

    def read(self) -> DataFrame:
        return self.table.read().drop("days")

    def _newer_ids(self, source_lines: DataFrame) -> DataFrame:
        def select_versions(lines: DataFrame, name: str) -> DataFrame:
            return lines.select(
                "id", F.struct(line_version().alias("version"), "adds").alias(name)
            )

        old, new = F.col("old"), F.col("new")
        diff_df = written(
            select_versions(self.lines.read(), "old")
            .join(select_versions(_to_contributions(source_lines), "new"), "id", "full")
            .withColumn(
                "is_newer", old.isNull() | (new.version > old.version).eqNullSafe(True)
            )
            .filter(
                F.col("is_newer")
                | old.version.update_seq.isNull() & ~old.eqNullSafe(new)
            )
        )
        if not diff_df.filter(~F.col("is_newer")).isEmpty():
            raise HistoryChanged(
                "order lines have gone, or changed without a later updated_at"
            )
        return diff_df.select("id")

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        updates = select_newer_updates(batch_df, self.lines, version)
        upserted = self.lines.upsert(
            updates.withColumn("replaces", F.col("stored.adds")), version
        )
        deltas = _to_signed_entries(upserted, "adds", 1).union(
            _to_signed_entries(upserted, "replaces", -1)
        )
        affected_totals = self.table.read(version, only=deltas.select("customer"))
        stored_entries = affected_totals.select("customer", F.inline("days"))
        self.table.upsert(
            _aggregate_entries(deltas.unionByName(stored_entries)), version
        )


def _to_contributions(versions: DataFrame) -> DataFrame:
    """Project line versions to their contribution (`adds`), which is null for ineligible lines."""
    is_eligible = is_live() & F.isnotnull("order_dt") & F.isnotnull("customer")
    contribution = F.when(
        is_eligible, F.struct("customer", "order_date", "value")
    ).cast(_CONTRIBUTION_SCHEMA)
    return priced_lines(versions).select(
        "id", "updated_at", "update_seq", contribution.alias("adds")
    )


def _to_signed_entries(lines: DataFrame, contribution_col: str, sign: int) -> DataFrame:
    entries = lines.filter(F.isnotnull(contribution_col)).select(
        f"{contribution_col}.*"
    )
    return entries.withColumns({"lines": F.lit(sign), "value": F.col("value") * sign})


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries by day, then by customer, marking customers with no lines as deleted."""
    daily_totals = F.when(F.col("lines") > 0, F.struct("order_date", "lines", "value"))
    return (
        entries.groupBy("customer", "order_date")
        .agg(F.sum("lines").alias("lines"), total("value").alias("value"))
        .groupBy("customer")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count(daily_totals).alias("order_times"),
            total("value").alias("net_sales"),
            F.collect_list(daily_totals).alias("days"),
            (F.sum("lines") == 0).alias(DELETED),
        )
    )


def stream_order_corrections(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Seed from the order lines, stream all updates, and return the stored customer totals."""
    return OrderCorrections.catch_up(spark, source, target)
