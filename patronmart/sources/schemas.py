"""Schema definitions and validation for the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
YEN = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()


class SchemaError(ValueError):
    """Raised when a source table is missing a required column or has a type mismatch."""


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in groups
            for name in names.split()
        ]
    )


ORDER_LINES = _build_schema(
    (LONG, "id"),
    (TEXT, "sales"),
    (INT, "detail"),
    (TEXT, "order_id customer method_name"),
    (LONG, "subtotal point_out total point point_in"),
    (TEXT, "rules order_id2 order_id3 regular_sales"),
    (TIME, "order_dt ship_dt cancel_dt return_dt"),
    (
        TEXT,
        "site source status affiliate advt promotion_code coupon_event devicetype block_id",
    ),
    (TEXT, "cancel_reason store goods item_code item_code2 item_code3 name"),
    (TEXT, "variation_group variation_name1 variation_name2"),
    (INT, "qty"),
    (YEN, "price amt"),
    (TEXT, "brand regular noshi_purpose_name"),
    (TEXT, "sales_name sales_name2 sales_kana sales_kana2 sales_zip"),
    (TIME, "created_at updated_at"),
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "customers": _build_schema(
        (TEXT, "customer guid line_id"),
        (DATE, "birth"),
        (TEXT, "skin_type skin_trouble"),
        (LONG, "point"),
        (DATE, "expires_dt"),
    ),
    "goods_work": _build_schema(
        (TEXT, "goods category_large category_medium category_detail category_line"),
        (TEXT, "product_kbn regular_flg product_name"),
    ),
    "regulars": _build_schema((TEXT, "regular_sales"), (TIME, "create_dt")),
    "coupons": _build_schema(
        (TEXT, "coupon customer coupon_event coupon_event_name"),
        (DATE, "s_dt f_dt expires_dt"),
        (FLAG, "used"),
    ),
    "order_updates": StructType([StructField("update_seq", LONG), *ORDER_LINES]),
    "order_export": _build_schema(
        (LONG, "export_row"),
        (TEXT, "order_id customer goods regular_sales"),
        (TEXT, "order_dt ship_dt cancel_dt return_dt price qty amt regular"),
    ),
    "registrations": _build_schema(
        (LONG, "registration_id"), (TEXT, "customer"), (DATE, "registered_dt")
    ),
    "coupon_holdouts": _build_schema(
        (LONG, "holdout_id"), (TEXT, "customer coupon_event"), (DATE, "s_dt")
    ),
}

# Minimum columns needed to build the marts. Tables not listed here require all declared columns.
REQUIRED_COLUMNS = {
    "order_lines": (
        "id order_id customer regular_sales order_dt ship_dt cancel_dt return_dt "
        "goods qty price regular"
    ).split(),
    "goods_work": (
        "goods category_medium category_line product_kbn regular_flg product_name"
    ).split(),
    "coupons": "coupon customer coupon_event coupon_event_name s_dt expires_dt used".split(),
}


def cast_to_declared(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types. In ANSI mode, an invalid cast raises an error."""
    present_fields = [field for field in SCHEMAS[table] if field.name in df.columns]
    return df.withColumns({f.name: df[f.name].cast(f.dataType) for f in present_fields})


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `df`, or raise a SchemaError listing all violations."""
    expected_schema = SCHEMAS[table]
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"column {name} is missing"
        for name in REQUIRED_COLUMNS.get(table, expected_schema.names)
        if name not in actual_types
    ]
    errors += [
        f"column {field.name} is {actual_types[field.name].simpleString()}, "
        f"expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    if errors:
        raise SchemaError(f"table {table}: " + "; ".join(errors))
    columns = [name for name in expected_schema.names if name in actual_types]
    return df if columns == df.columns else df.select(columns)
