"""Purchase mart lists of what a customer bought on given purchase days and in given periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.dates import days_since
from patronmart.functions.text import comma_list
from patronmart.marts.history import build_mart_rows
from patronmart.plans.days import order_days
from patronmart.plans.lines import with_goods
from patronmart.rules import YEAR_DAYS
from patronmart.sources.tables import Source, open_tables

SCOPES = ("first", "second", "third", "one_year", "latest", "all")

# Maps each list column's suffix to its source column.
LIST_ATTRIBUTES = {
    "goods_type": "goods_type",
    "product_name": "product_name",
    "goods": "goods",
    "goods_line": "category_line",
}


def _scope_conditions(as_of: date) -> dict[str, Column]:
    rank = F.col("order_rank")
    return {
        "first": rank == 1,
        "second": rank == 2,
        "third": rank == 3,
        "one_year": days_since("order_date", as_of) <= YEAR_DAYS,
        "latest": rank == F.col("max_order_rank"),
        "all": F.lit(True),
    }


def _items_in_scope(scope_no: Column) -> Column:
    return F.filter("bought", lambda item: F.bit_get(item["scopes"], scope_no) == 1)


def _list_per_attribute(items: Column) -> Column:
    return F.transform(
        F.array(*[items[column] for column in LIST_ATTRIBUTES.values()]), comma_list
    )


def explode_scoped_goods(
    days: DataFrame, as_of: date, scopes: Sequence[str] = SCOPES
) -> DataFrame:
    """Explode each ranked day's basket into `goods` rows, with a bitmask of matching `scopes`."""
    conditions = _scope_conditions(as_of)
    bitmask = sum(
        F.when(conditions[scope], 1 << n).otherwise(0) for n, scope in enumerate(scopes)
    )
    return days.select("*", bitmask.alias("scopes"), F.explode("basket").alias("goods"))


def build_goods_lists(
    purchases: DataFrame,
    goods_work: DataFrame,
    scopes: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per customer with `aggregates` and every `<scope>_<attribute>` list.

    Product attributes are joined here, so earlier shuffles carry only goods codes. The set
    collected per customer is at most a few times the size of the product master.
    """
    items_by_scope = F.transform(
        F.sequence(F.lit(0), F.lit(len(scopes) - 1)), _items_in_scope
    )
    list_exprs = [
        f"lists[{scope_no}][{attribute_no}] AS {scope}_{attribute}"
        for attribute_no, attribute in enumerate(LIST_ATTRIBUTES)
        for scope_no, scope in enumerate(scopes)
    ]
    return (
        with_goods(purchases, goods_work)
        .groupBy("customer")
        .agg(
            F.collect_set(F.struct("scopes", *LIST_ATTRIBUTES.values())).alias(
                "bought"
            ),
            *aggregates,
        )
        .withColumn("lists", F.transform(items_by_scope, _list_per_attribute))
        .selectExpr("* EXCEPT (bought, lists)", *list_exprs)
    )


def build_mart_lists(
    spark: SparkSession, source: Source, as_of: date, scopes: Sequence[str]
) -> DataFrame:
    """Build the lists for the given scopes for each customer in the purchase mart."""
    tables = open_tables(spark, source)
    purchases = explode_scoped_goods(order_days(tables, as_of), as_of, scopes)
    purchases = purchases.groupBy("customer", "goods").agg(
        F.bit_or("scopes").alias("scopes")
    )
    return build_mart_rows(
        build_goods_lists(purchases, tables.goods_work, scopes), tables
    )


def nth_order_lists(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """List what each customer bought on their first, second and third purchase day."""
    as_of = as_of or today()
    return build_mart_lists(spark, source, as_of, ("first", "second", "third"))


def latest_order_lists(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """List what each customer bought on their latest purchase day.

    The lists are null for customers with a future-dated order, or a purchase day whose goods are
    all missing from the product master. Use `latest_rank_mismatch` to identify them.
    """
    as_of = as_of or today()
    return build_mart_lists(spark, source, as_of, ("latest",))


def history_lists(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """List what each customer ordered in the last year and over their full history."""
    as_of = as_of or today()
    return build_mart_lists(spark, source, as_of, ("one_year", "all"))
