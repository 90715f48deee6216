"""Load order lines from text exports and quarantine rows that fail to parse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.functions.money import PRICE
from patronmart.sinks.scratch import new_scratch_folder
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import Source, open_tables

ACCEPTED = "export_lines"
QUARANTINE = "export_quarantine"

# Spark's casts accept many more formats than an export allows, so validate the format first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}( {_TIME_OF_DAY_PATTERN})?\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z"


def _parse_timestamp(text: Column) -> Column:
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def _parse_price(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(PRICE))


def _parse_double(text: Column) -> Column:
    return _parse_price(text).cast("double")


_COLUMN_PARSERS = {
    "order_dt": _parse_timestamp,
    "ship_dt": _parse_timestamp,
    "cancel_dt": _parse_timestamp,
    "return_dt": _parse_timestamp,
    "price": _parse_price,
    "qty": _parse_double,
    "amt": _parse_double,
    "regular": _parse_double,
}


def parse_export(export: DataFrame) -> DataFrame:
    """Parse the export's timestamp and numeric columns. Blank or malformed values become null."""
    return export.withColumns(
        {name: parse(F.trim(name)) for name, parse in _COLUMN_PARSERS.items()}
    )


def bad_fields() -> Column:
    """Return a raw row's malformed field names, sorted and comma-separated; empty if none."""
    parse_errors = [
        F.when((F.trim(name) != "") & parse(F.trim(name)).isNull(), name)
        for name, parse in sorted(_COLUMN_PARSERS.items())
    ]
    return F.concat_ws(",", *parse_errors)


def load_order_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    delivery: str = "order_export",
) -> DataFrame:
    """Parse and store valid rows, quarantine invalid rows as is, and return all rows parsed.

    Each `delivery` has its own snapshot in both tables; `read_snapshot_tables` reads them together.
    Loads are idempotent: reloading a delivery overwrites its snapshot instead of appending rows.
    """
    target = target or new_scratch_folder(spark)
    validated = open_tables(spark, source).order_export.withColumn(
        "bad_fields", bad_fields()
    )
    is_valid = F.col("bad_fields") == ""
    accepted = SnapshotTable(spark, f"{target}/{ACCEPTED}/{delivery}").publish(
        parse_export(validated.filter(is_valid).drop("bad_fields"))
    )
    rejected = SnapshotTable(spark, f"{target}/{QUARANTINE}/{delivery}").publish(
        validated.filter(~is_valid)
    )
    all_rows = accepted.unionByName(parse_export(rejected), allowMissingColumns=True)
    return all_rows.withColumn("accepted", F.isnull("bad_fields"))
