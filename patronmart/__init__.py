"""Customer marts, reports and campaign lists for a mail-order cosmetics shop, built on Spark."""

from patronmart.session import build_session
from patronmart.sources.schemas import SchemaError
from patronmart.sources.tables import ShopTables

__all__ = ["SchemaError", "ShopTables", "build_session"]
