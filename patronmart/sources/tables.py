"""Load source tables from a folder, a catalog or DataFrames, and validate their schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from patronmart.sources.schemas import SCHEMAS, cast_to_declared, enforce_schema

MART_SOURCES = ("order_lines", "customers", "goods_work", "regulars", "coupons")

# Text formats are untyped, so they are read with the declared schema and fail on malformed rows.
TEXT_FORMATS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
    "json": {},
}


class ShopTables:
    """The source tables of one shop, each loaded and validated lazily on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "ShopTables":
        """Load each table from the file or folder at `<folder>/<table>.<format>`."""

        def load_table(name: str) -> DataFrame:
            reader = spark.read.format(file_format)
            if file_format in TEXT_FORMATS:
                reader = reader.schema(SCHEMAS[name])
                reader = reader.options(mode="FAILFAST", **TEXT_FORMATS[file_format])
            return reader.load(f"{folder}/{name}.{file_format}")

        return cls(load_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        name_mapping: Mapping[str, str] | None = None,
    ) -> "ShopTables":
        """Load tables from a catalog database; `name_mapping` overrides their catalog names."""
        name_mapping = name_mapping or {}
        return cls(
            lambda name: spark.table(f"{database}.{name_mapping.get(name, name)}")
        )

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> "ShopTables":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__)

    def casting(self) -> "ShopTables":
        """Return a copy that casts mismatched types (e.g. string timestamps) instead of failing."""
        return ShopTables(lambda name: cast_to_declared(self._load(name), name))

    def replacing(self, **overrides: DataFrame) -> "ShopTables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return ShopTables(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def table(self, name: str) -> DataFrame:
        """Return the validated table with only its declared columns."""
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._load(name), name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Eagerly validate the named tables, raising a SchemaError if any is invalid."""
        for name in names:
            self.table(name)

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def goods_work(self) -> DataFrame:
        return self.table("goods_work")

    @property
    def regulars(self) -> DataFrame:
        return self.table("regulars")

    @property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def order_export(self) -> DataFrame:
        return self.table("order_export")


Source = str | ShopTables


def open_tables(spark: SparkSession, source: Source) -> ShopTables:
    """Resolve a job's source, either a Parquet folder path or an existing ShopTables instance."""
    return (
        source
        if isinstance(source, ShopTables)
        else ShopTables.from_folder(spark, str(source))
    )
