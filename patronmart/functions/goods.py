"""Product classification based on product master columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronmart import rules


def is_skincare() -> Column:
    return F.col("product_kbn").contains(rules.SKINCARE)


def is_makeup() -> Column:
    return F.col("product_kbn").contains(rules.MAKEUP)


def is_full_size() -> Column:
    return F.col("product_kbn").isin(rules.FULL_SIZE_SKINCARE, rules.FULL_SIZE_MAKEUP)


def is_trial() -> Column:
    return F.col("category_medium").contains(rules.TRIAL)


def is_subscription() -> Column:
    return F.col("regular_flg") == rules.SUBSCRIPTION_FLAG


def is_lotion() -> Column:
    return F.col("product_name").contains(rules.LOTION)


def is_serum() -> Column:
    return F.col("product_name").contains(rules.SERUM)


def goods_type() -> Column:
    """Return the product type used in marketing reports.

    The order of precedence is trial set, subscription, sample, then makeup. All other products
    fall back to their product class.
    """
    category = F.col("category_medium")
    product_class = F.col("product_kbn")
    type_expr = (
        F.when(is_trial(), category)
        .when(is_subscription(), F.concat(product_class, F.lit(rules.SUBSCRIPTION)))
        .when(product_class == rules.SAMPLE, product_class)
    )
    for makeup_type, categories in rules.MAKEUP_TYPES.items():
        type_expr = type_expr.when(category.isin(*categories), makeup_type)
    return type_expr.otherwise(product_class)
