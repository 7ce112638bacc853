"""Readers for the raw landing tables and CSV drop files."""

from ledgerline.sources.raw import (
    CUSTOMER_COLUMNS,
    PRODUCT_CATEGORY_COLUMNS,
    PRODUCT_COLUMNS,
    SALES_COLUMNS,
    raw_schema,
    read_table,
)

__all__ = [
    "CUSTOMER_COLUMNS",
    "PRODUCT_CATEGORY_COLUMNS",
    "PRODUCT_COLUMNS",
    "SALES_COLUMNS",
    "raw_schema",
    "read_table",
]
