"""Progressively stricter order line filters. All of them also support streaming DataFrames."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.functions.dates import month_of
from patronmart.functions.money import net_price, tax_percent
from patronmart.functions.orders import is_live
from patronmart.operators.joins import skew_safe_join
from patronmart.plans.masters import typed_goods
from patronmart.sources.tables import ShopTables


def priced_lines(order_lines: DataFrame) -> DataFrame:
    """Add date columns, `tax_percent`, `net_price` and the tax-exclusive `value` to each line."""
    order_date = F.col("order_dt").cast("date")
    net_unit_price = net_price(F.col("price"), F.col("tax_percent"))
    return order_lines.withColumns(
        {
            "order_date": order_date,
            "order_month": month_of(order_date),
            "ship_date": F.col("ship_dt").cast("date"),
            "tax_percent": tax_percent(order_date),
        }
    ).withColumns({"net_price": net_unit_price, "value": net_unit_price * F.col("qty")})


def live_lines(order_lines: DataFrame) -> DataFrame:
    """Return priced lines that are neither cancelled nor returned, including future-dated ones."""
    return priced_lines(order_lines.filter(is_live()))


def sold_lines(order_lines: DataFrame, as_of: date) -> DataFrame:
    """Return live lines ordered on or before `as_of`."""
    return live_lines(order_lines).filter(F.col("order_date") <= as_of)


def customer_lines(order_lines: DataFrame, as_of: date) -> DataFrame:
    """Return sold lines with a non-null customer, who need not be in the customer master."""
    return sold_lines(order_lines, as_of).filter(F.isnotnull("customer"))


def with_goods(lines: DataFrame, goods_work: DataFrame) -> DataFrame:
    """Inner-join lines to the product master, fanning out to one row per matching product row."""
    return skew_safe_join(lines, typed_goods(goods_work), "goods")


def lines_with_goods(tables: ShopTables, as_of: date) -> DataFrame:
    """Return purchase mart lines before the customer master join (see `filter_known_customers`)."""
    return with_goods(customer_lines(tables.order_lines, as_of), tables.goods_work)
