"""Parsing of the feed's raw text columns into typed values.

Every rule yields NULL for text it cannot read instead of failing, so the
expressions behave the same with ANSI mode on or off (``try_cast``,
``try_to_date``). All of them are built-in Catalyst expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
LITRES_TYPE = "decimal(18,3)"

# Longitude: the number right after "POINT (": optional minus, digits, a point, digits.
LONGITUDE_PATTERN = r"POINT \((-?\d+\.\d+)"
# Latitude: the number after that longitude and exactly one space, in the same form.
LATITUDE_PATTERN = r"POINT \(-?\d+\.\d+ (-?\d+\.\d+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Accepted sale-day layouts: (separator that marks the layout, format that reads it).
DATE_FORMATS = (("/", "M/d/yyyy"), ("-", "yyyy-MM-dd"))


def parse_sale_date(c: str | Column) -> Column:
    """Trimmed text read as M/D/YYYY or YYYY-MM-DD; anything else is NULL.

    Each format is tried only on text holding its separator, so well-formed dates
    never take the parser's failure path (which costs an exception per row); the
    strict parser still rejects other shapes and impossible days such as 02/30/2021.
    """
    text = F.trim(_col(c))
    expr = None
    for separator, fmt in DATE_FORMATS:
        cond = F.instr(text, separator) > 0
        parsed = F.try_to_date(text, fmt)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def point_longitude(c: str | Column) -> Column:
    """Longitude of a WKT ``POINT (lon lat)`` text; NULL without a decimal point."""
    return F.regexp_extract(_col(c), LONGITUDE_PATTERN, 1).try_cast("double")


def point_latitude(c: str | Column) -> Column:
    """Latitude of a WKT point; NULL whenever the longitude does not parse."""
    return F.regexp_extract(_col(c), LATITUDE_PATTERN, 1).try_cast("double")


def parse_money(c: str | Column) -> Column:
    """Money text with every ``$`` removed, as decimal(18,2); commas or words give NULL."""
    return F.replace(_col(c), F.lit("$"), F.lit("")).try_cast(MONEY_TYPE)


def parse_count(c: str | Column) -> Column:
    """Integer count from text such as ``12`` or ``12.0``, truncated toward zero.

    The text goes through a wide decimal, so ``NaN`` or ``Infinity`` give NULL and
    fractions are cut, not rounded.
    """
    return _col(c).try_cast("decimal(38,18)").try_cast("int")


def parse_litres(c: str | Column) -> Column:
    """Volume text as decimal(18,3)."""
    return _col(c).try_cast(LITRES_TYPE)
