"""Maintain daily tax-exclusive sales by goods type from a stream of order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.clock import today
from patronmart.functions.money import total
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.lines import customer_lines
from patronmart.plans.masters import customer_codes, typed_goods
from patronmart.sinks.keyed import KeyedTable
from patronmart.sinks.scratch import written
from patronmart.sources.tables import ShopTables, Source
from patronmart.streaming.job import StreamJob

_KEYS = ["order_date", "goods_type"]


class DailySales(StreamJob):
    """Merges each micro-batch into the stored daily totals, however late its rows arrive.

    Master tables are joined per micro-batch rather than on the stream so that lines can be
    pre-aggregated by customer. Otherwise, a shared account would skew the join onto one task.
    """

    NAME = "daily_sales"
    COLUMNS = (
        "customer",
        "goods",
        "order_dt",
        "cancel_dt",
        "return_dt",
        "price",
        "qty",
    )

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = KeyedTable(
            spark,
            f"{self.folder}/days",
            _KEYS,
            "order_date date, goods_type string, line_count bigint, net_sales decimal(38,2)",
        )

    def writer(
        self, order_lines: DataFrame, masters: ShopTables, as_of: date
    ) -> DataStreamWriter:
        """Build the writer, materializing customer master counts once for the stream's lifetime."""
        self._hold_date(as_of)
        customers = written(customer_codes(masters.customers))
        return self._writer(
            order_lines, customers, typed_goods(masters.goods_work), as_of
        )

    def replaying(self, tables: ShopTables, as_of: date) -> DataStreamWriter:
        self._hold_date(as_of)
        customers = self._follow_master("customers", customer_codes(tables.customers))
        goods_types = typed_goods(tables.goods_work).select("goods", "goods_type")
        goods = self._follow_master("goods_work", goods_types)
        lines = self._replay("order_lines", tables.order_lines.select(*self.COLUMNS))
        return self._writer(lines, customers, goods, as_of)

    def _writer(
        self,
        order_lines: DataFrame,
        customers: DataFrame,
        goods: DataFrame,
        as_of: date,
    ) -> DataStreamWriter:
        def apply_batch(batch_df: DataFrame, version: int) -> None:
            customer_totals = (
                skew_safe_join(batch_df, goods, "goods")
                .groupBy("customer", *_KEYS)
                .agg(F.count("*").alias("lines"), F.sum("value").alias("value"))
            )
            deltas = customer_totals.join(customers, "customer").select(
                *_KEYS,
                (F.col("lines") * F.col("customer_rows")).alias("line_count"),
                (F.col("value") * F.col("customer_rows")).alias("net_sales"),
                F.lit(True).alias("touched"),
            )
            totals = (
                deltas.unionByName(
                    self.table.read(before=version), allowMissingColumns=True
                )
                .groupBy(_KEYS)
                .agg(
                    F.sum("line_count").alias("line_count"),
                    total("net_sales").alias("net_sales"),
                    F.max("touched").alias("touched"),
                )
            )
            self.table.upsert(totals.filter("touched"), version)

        columns = ["customer", "goods", "order_date", "value"]
        return self._batch_writer(
            customer_lines(order_lines, as_of).select(columns), apply_batch
        )


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream all order lines into the daily sales table and return it."""
    return DailySales.catch_up(spark, source, target, as_of or today())
