"""Business rules for order lines, subscriptions and purchase frequency."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronmart.functions.dates import days_since, whole_days
from patronmart.rules import FIRST_DELIVERY_DAYS, TOP_RANK

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def is_live() -> Column:
    """Check whether an order line is neither cancelled nor returned."""
    return F.isnull("cancel_dt") & F.isnull("return_dt")


def delivery_number() -> Column:
    """Parse the subscription delivery number: 0 for one-off orders, null if non-numeric."""
    text = F.col("regular")
    # Fast path: most lines are one-off orders, and an equality check is much cheaper than a regex.
    return F.when(text == "0", 0.0).when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("double")
    )


def days_into_contract() -> Column:
    """Count whole days from an order line's subscription start to its shipment."""
    return whole_days(F.col("ship_dt"), F.col("regular_contract_date"))


def is_first_delivery() -> Column:
    """Check whether a line ships at most `FIRST_DELIVERY_DAYS` days into its subscription.

    Shipments before the subscription start also count.
    """
    return days_into_contract() <= FIRST_DELIVERY_DAYS


def first_delivery_flag() -> Column:
    """Return 1 for a first delivery and null otherwise, as stored in the marts."""
    return F.when(is_first_delivery(), 1)


def frequency_rank(purchase_days: Column) -> Column:
    """Map the number of purchase days to a rank label (F0, F1, ...), capped at `TOP_RANK`."""
    return F.concat(F.lit("F"), F.least(purchase_days, F.lit(TOP_RANK)).cast("string"))


def is_active(last_ship_date: Column, as_of: date, max_days: int) -> Column:
    """Check whether a shipment is at most `max_days` days old or future-dated. False if null."""
    return F.coalesce(days_since(last_ship_date, as_of) <= max_days, F.lit(False))


def line_version() -> Column:
    """Return the sort key for order line versions: update time, then sequence, nulls first."""
    return F.struct("updated_at", "update_seq")
