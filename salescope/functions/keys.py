"""Keys derived from invoice line text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines whose text carries no invoice number are spread over this many negative blocks.
FALLBACK_BLOCKS = 64


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_of(line: str | Column = "invoice_line") -> Column:
    """Invoice number of an invoice line: ``INV-`` and ten digits."""
    return F.substring(_col(line), 1, 14)


def line_block(line: str | Column = "invoice_line", per_block: int = 100_000) -> Column:
    """Block of an invoice line: its ten-digit invoice number divided by ``per_block``.

    Every delivery of a line falls in the same block, and since invoice numbers grow
    with time, late lines and corrections fall in a few recent blocks.
    """
    col = _col(line)
    number = F.substring(col, 5, 10).try_cast("bigint")
    fallback = -1 - F.pmod(F.xxhash64(col), F.lit(FALLBACK_BLOCKS))
    return F.coalesce(F.floor(number / per_block), fallback).cast("bigint")
