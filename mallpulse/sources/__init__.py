"""Source tables in, report datasets out."""

from .schemas import DIMENSIONS, PURCHASE_COLUMNS, SCHEMAS, SchemaError
from .tables import LoyaltyTables, conform, table_path

__all__ = [
    "DIMENSIONS",
    "PURCHASE_COLUMNS",
    "SCHEMAS",
    "LoyaltyTables",
    "SchemaError",
    "conform",
    "table_path",
]
