"""Row-level business rules for coupons."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronmart.rules import BIRTHDAY_PREFIX

BIRTHDAY, OTHER = "birthday", "other"


def is_birthday_coupon() -> Column:
    return F.col("coupon_event").startswith(BIRTHDAY_PREFIX)


def coupon_kind() -> Column:
    return F.when(is_birthday_coupon(), BIRTHDAY).otherwise(OTHER)


def is_unexpired(as_of: date) -> Column:
    """Check whether a campaign coupon is unexpired on `as_of`, even if used or not yet active."""
    return F.isnotnull("coupon_event") & (F.col("expires_dt") >= as_of)


def campaign_kind() -> Column:
    """Return the campaign code without its year-month suffix."""
    return F.regexp_replace("coupon_event", r"[0-9]+\z", "")
