"""Consumption tax calculations and exact sums of yen amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronmart.rules import TAX_RATE_SCHEDULE

PRICE = "decimal(18,2)"
AMOUNT = "decimal(38,2)"


def tax_percent(order_date: Column) -> Column:
    """Return the tax percentage included in prices on the order date."""
    tax_pct = F.lit(0)
    for effective_date, rate in TAX_RATE_SCHEDULE:
        tax_pct = F.when(order_date >= effective_date, rate).otherwise(tax_pct)
    return tax_pct


def net_price(price: Column, tax_pct: Column) -> Column:
    """Return the price excluding tax, rounded to the nearest yen (half away from zero).

    Untaxed prices are unchanged. Integer division is as exact as decimal division here and takes
    half the time.
    """
    divisor = tax_pct + 100
    scaled_price = (price * 200).cast("long")
    rounding_offset = F.when(price < 0, -divisor).otherwise(divisor)
    rounded = F.call_function("div", scaled_price + rounding_offset, divisor * 2)
    return F.when(tax_pct == 0, price).otherwise(rounded.cast(PRICE))


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT)


def to_sen(price: Column) -> Column:
    """Convert a price to sen (hundredths of a yen), as an integer-valued double.

    These doubles sum exactly in any order, up to 90 trillion yen, and much faster than
    38-digit decimals.
    """
    return F.rint(price.cast("double") * 100)
