"""Order mart metrics for shipments in the current month and the coming year.

Only those shipments are read, so the subscription lookup covers a few weeks of order lines
rather than the full history.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart import rules
from patronmart.clock import today
from patronmart.functions.dates import month_end, month_start
from patronmart.functions.orders import is_first_delivery
from patronmart.functions.text import contains_any
from patronmart.marts.history import build_mart_rows, value_in_sen
from patronmart.plans.lines import lines_with_goods
from patronmart.plans.masters import with_contract_start
from patronmart.sources.tables import Source, open_tables

# Keywords for each sales kind. A goods type matches if it contains any of them.
SALES_KINDS = {
    "skincare": rules.SKINCARE_SALES_WORDS,
    "make": (rules.MAKEUP,),
    "point_make": (rules.POINT_MAKEUP,),
    "base_make": (rules.BASE_MAKEUP,),
    "regular": (rules.SUBSCRIPTION,),
}
MONTH_TOTALS = (
    "total_in_a_month",
    *[f"total_in_a_month_{kind}" for kind in SALES_KINDS],
    "total_in_a_month_first_regular",
)
YEAR_TOTAL = "total_in_a_year"

# The order line columns that `current_sales` requires.
SALE_COLUMNS = (
    "id customer order_id regular_sales ship_dt ship_date net_price qty goods_type"
).split()


def sales_kind_conditions() -> dict[str, Column]:
    return {
        kind: contains_any(F.col("goods_type"), keywords)
        for kind, keywords in SALES_KINDS.items()
    }


def _year_end(as_of: date) -> date:
    return as_of + timedelta(days=rules.YEAR_DAYS)


def current_period(as_of: date) -> tuple[date, date]:
    """Return the inclusive ship date range covering the current month and the coming year."""
    return month_start(as_of), _year_end(as_of)


def _forward_year_total(as_of: date) -> Column:
    in_forward_year = F.col("ship_date").between(as_of, _year_end(as_of))
    return F.sum(F.when(in_forward_year, value_in_sen())).alias(YEAR_TOTAL)


def current_sales(lines: DataFrame, regulars: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each customer's monthly totals, monthly order count and forward-year total.

    Amounts are in sen. Customers with no shipment in either period are omitted.
    """
    current_lines = lines.filter(F.col("ship_date").between(*current_period(as_of)))
    in_current_month = F.col("ship_date") <= month_end(as_of)
    kind_conditions = sales_kind_conditions()
    conditions = [
        F.lit(True),
        *kind_conditions.values(),
        kind_conditions["regular"] & is_first_delivery(),
    ]
    month_sen = F.col("month_sen")
    return (
        with_contract_start(current_lines, regulars)
        .withColumn("month_sen", F.when(in_current_month, value_in_sen()))
        .groupBy("customer")
        .agg(
            *[
                F.sum(F.when(condition, month_sen)).alias(name)
                for name, condition in zip(MONTH_TOTALS, conditions)
            ],
            F.count_distinct(F.when(in_current_month, F.col("order_id"))).alias(
                "order_count_in_a_month"
            ),
            _forward_year_total(as_of),
        )
    )


def with_current_sales(
    metrics: DataFrame, lines: DataFrame, regulars: DataFrame, as_of: date
) -> DataFrame:
    """Left join current sales onto per-customer rows. Unmatched rows get null totals and 0 orders."""
    sales = current_sales(lines, regulars, as_of)
    return metrics.join(sales, "customer", "left").fillna({"order_count_in_a_month": 0})


def month_sales_by_kind(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum each customer's pre-tax sales shipped in the month of `as_of`, by kind of goods."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    lines = lines_with_goods(tables, as_of)
    sales = with_current_sales(
        lines.select("customer").distinct(), lines, tables.regulars, as_of
    )
    return build_mart_rows(sales.drop(YEAR_TOTAL), tables, sen=MONTH_TOTALS)


def forward_year_sales(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum each customer's pre-tax sales that ship on `as_of` or in the following 365 days."""
    as_of = as_of or today()
    tables = open_tables(spark, source)
    sales = (
        lines_with_goods(tables, as_of)
        .groupBy("customer")
        .agg(_forward_year_total(as_of))
    )
    return build_mart_rows(sales, tables, sen=(YEAR_TOTAL,))
