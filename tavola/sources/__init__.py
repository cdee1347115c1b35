"""Reading the nine source tables with declared schemas."""

from tavola.sources.tables import (
    RESTAURANT_TABLES,
    PIZZA_TABLES,
    SCHEMAS,
    TABLE_NAMES,
    MissingColumnError,
    Tables,
    load_order_tables,
    load_tables,
    read_table,
)

__all__ = [
    "RESTAURANT_TABLES", "PIZZA_TABLES", "SCHEMAS", "TABLE_NAMES", "MissingColumnError",
    "Tables", "load_order_tables", "load_tables", "read_table",
]
