"""Readers and writers for the market's tables."""

from salescope.sources.tables import (
    RAW_INVOICE_COLUMNS,
    RAW_INVOICE_SCHEMA,
    read_invoices,
    read_raw_csv,
    read_table,
    table_path,
)

__all__ = [
    "RAW_INVOICE_COLUMNS",
    "RAW_INVOICE_SCHEMA",
    "read_invoices",
    "read_raw_csv",
    "read_table",
    "table_path",
]
