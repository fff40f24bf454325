"""Schemas and column definitions for the flat input feed and the output inventory documents."""

from typing import NamedTuple


class Quantity(NamedTuple):
    """A stock quantity: its feed column, its field in the ``stock`` struct and its default value."""

    column: str
    field: str
    default: int


KEY_COLUMN = "inventory_id"
ID_COLUMNS = (KEY_COLUMN, "product_id", "warehouse_id")
QUANTITIES = (
    Quantity("available_stock", "available", 0),
    Quantity("reserved_stock", "reserved", 0),
    Quantity("damaged_stock", "damaged", 0),
    Quantity("reorder_level", "reorder_level", 25),
)
QUANTITY_COLUMNS = tuple(quantity.column for quantity in QUANTITIES)
STOCK_FIELDS = tuple(quantity.field for quantity in QUANTITIES)

FEED_COLUMNS = (*ID_COLUMNS, *QUANTITY_COLUMNS, "last_updated", "batch_number")
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)
# Feed columns that are expected to be strings. Quantity columns may have any type.
TEXT_COLUMNS = (*ID_COLUMNS, "last_updated", "batch_number")

# Columns of a cleansed report that describe the record's state.
STATE_COLUMNS = ("product_id", "warehouse_id", *QUANTITY_COLUMNS, "batch_number")
REPORT_COLUMNS = (KEY_COLUMN, *STATE_COLUMNS, "updated_at")
REPORT_SCHEMA = """
    inventory_id string, product_id string, warehouse_id string,
    available_stock int, reserved_stock int, damaged_stock int, reorder_level int,
    batch_number string, updated_at timestamp
"""
# Deduplication order: the latest report per key wins. Ties go to the greatest state, with nulls sorting lowest.
PRECEDENCE_COLUMNS = ("updated_at", *STATE_COLUMNS)

DOCUMENT_COLUMNS = (
    "_id",
    *ID_COLUMNS,
    "stock",
    "last_updated",
    "batch_number",
    "pipeline_loaded_at",
)
DOCUMENT_SCHEMA = """
    _id string, inventory_id string, product_id string, warehouse_id string,
    stock struct<available: int, reserved: int, damaged: int, reorder_level: int>,
    last_updated string, batch_number string, pipeline_loaded_at timestamp
"""

PRODUCT_SCHEMA = "_id string, name string, price decimal(18,2), image_url string"
# Decimal types for a unit price and for an aggregated amount.
PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(38,2)"
