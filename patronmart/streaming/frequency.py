"""Maintain each customer's frequency rank and order and ship dates from streamed order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronmart.clock import today
from patronmart.functions.orders import frequency_rank
from patronmart.plans.lines import customer_lines
from patronmart.plans.masters import customer_codes
from patronmart.sinks.keyed import KeyedTable
from patronmart.sinks.scratch import written
from patronmart.sources.tables import ShopTables, Source
from patronmart.streaming.job import StreamJob


class CustomerFrequency(StreamJob):
    """Computes frequency ranks from each customer's distinct order dates in Spark's state store."""

    NAME = "customer_frequency"
    COLUMNS = ("customer", "goods", "order_dt", "ship_dt", "cancel_dt", "return_dt")

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = KeyedTable(
            spark,
            f"{self.folder}/customers",
            ["customer"],
            "customer string, f_rank string, order_times bigint, first_order_date date, "
            "last_order_date date, last_ship_date date",
        )

    def writer(
        self, order_lines: DataFrame, masters: ShopTables, as_of: date
    ) -> DataStreamWriter:
        """Build the writer, materializing customer master counts once for the stream's lifetime."""
        self._hold_date(as_of)
        customers = written(customer_codes(masters.customers))
        return self._writer(
            order_lines, customers, masters.goods_work.select("goods"), as_of
        )

    def replaying(self, tables: ShopTables, as_of: date) -> DataStreamWriter:
        self._hold_date(as_of)
        customers = self._follow_master(
            "customers", tables.customers.select("customer").distinct()
        )
        goods = self._follow_master("goods_work", tables.goods_work.select("goods"))
        lines = self._replay("order_lines", tables.order_lines.select(*self.COLUMNS))
        return self._writer(lines, customers, goods, as_of)

    def _writer(
        self,
        order_lines: DataFrame,
        customers: DataFrame,
        goods: DataFrame,
        as_of: date,
    ) -> DataStreamWriter:
        order_times = F.size("dates").cast("long")
        frequency_updates = (
            customer_lines(order_lines, as_of)
            .join(goods, "goods", "left_semi")
            .groupBy("customer")
            .agg(
                F.collect_set("order_date").alias("dates"),
                F.max("ship_date").alias("shipped"),
            )
            .select(
                "customer",
                frequency_rank(order_times).alias("f_rank"),
                order_times.alias("order_times"),
                F.array_min("dates").alias("first_order_date"),
                F.array_max("dates").alias("last_order_date"),
                F.col("shipped").alias("last_ship_date"),
            )
        )

        def apply_batch(batch_df: DataFrame, version: int) -> None:
            self.table.upsert(batch_df.join(customers, "customer"), version)

        return self._batch_writer(frequency_updates, apply_batch)


def stream_customer_frequency(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    target: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream all order lines into the frequency rank table and return it.

    Each micro-batch commits `state_partitions` state stores, by default one per shuffle partition.
    The partition count is fixed by the target's first run. The caller's session is not modified.
    """
    if state_partitions:
        settings = spark.conf.getAll | {
            "spark.sql.shuffle.partitions": str(state_partitions)
        }
        spark = spark.newSession()
        for key in filter(spark.conf.isModifiable, settings):
            spark.conf.set(key, settings[key])
    return CustomerFrequency.catch_up(spark, source, target, as_of or today())
