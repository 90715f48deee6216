"""Flag first subscription deliveries from line and contract streams, in any arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.clock import today
from patronmart.functions.orders import first_delivery_flag
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import sold_lines
from patronmart.plans.masters import contract_starts
from patronmart.sinks.keyed import KeyedTable
from patronmart.sources.tables import ShopTables, Source
from patronmart.streaming.job import StreamJob

_LINE = ["id", "regular_sales", "ship_dt"]


class FirstDeliveries(StreamJob):
    """Writes subscription lines immediately and updates them if an earlier contract date arrives.

    A stream-stream join could neither retract a row nor emit a line without a contract, so the
    streams are unioned and each micro-batch is joined to the stored tables.
    """

    NAME = "first_deliveries"
    LINE_COLUMNS = (*_LINE, "order_dt", "cancel_dt", "return_dt")

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.contracts = KeyedTable(
            spark,
            f"{self.folder}/contracts",
            ["regular_sales"],
            "regular_sales string, regular_contract_date timestamp_ntz",
        )
        self.table = KeyedTable(
            spark,
            f"{self.folder}/lines",
            ["regular_sales", "id"],
            "id bigint, regular_sales string, ship_dt timestamp_ntz, "
            "regular_contract_date timestamp_ntz, first_regular_flg int",
        )

    def writer(
        self, order_lines: DataFrame, regulars: DataFrame, as_of: date
    ) -> DataStreamWriter:
        self._hold_date(as_of)
        lines = sold_lines(order_lines, as_of).select(_LINE)
        events = lines.unionByName(regulars, allowMissingColumns=True)
        subscription_events = events.filter(F.isnotnull("regular_sales"))
        return self._batch_writer(subscription_events, self._apply, self.contracts)

    def replaying(self, tables: ShopTables, as_of: date) -> DataStreamWriter:
        self._hold_date(as_of)
        lines = self._replay(
            "order_lines", tables.order_lines.select(*self.LINE_COLUMNS)
        )
        return self.writer(lines, self._replay("regulars", tables.regulars), as_of)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        batch_starts = contract_starts(batch_df)
        stored_starts = self.contracts.read(
            version, only=batch_starts.select("regular_sales")
        )
        joined_starts = batch_starts.join(
            stored_starts.toDF("regular_sales", "known"), "regular_sales", "left"
        )
        is_earlier = F.isnull("known") | (
            F.col("regular_contract_date") < F.col("known")
        )
        updated_starts = self.contracts.upsert(
            joined_starts.filter(is_earlier), version
        )

        stale_lines = self.table.read(
            version, only=updated_starts.select("regular_sales")
        )
        lines = (
            batch_df.filter(F.isnotnull("id"))
            .select(_LINE)
            .union(stale_lines.select(_LINE))
        )
        current_starts = self.contracts.read(only=batch_df.select("regular_sales"))
        enriched = skew_safe_join(lines, current_starts, "regular_sales", "left")
        self.table.upsert(
            enriched.withColumn("first_regular_flg", first_delivery_flag()), version
        )


def stream_first_subscription_lines(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream all order lines and contracts, and return the stored first-delivery flags."""
    return FirstDeliveries.catch_up(spark, source, target, as_of or today())
