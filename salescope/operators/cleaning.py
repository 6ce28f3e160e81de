"""Cleaning of raw invoice lines.

One projection turns the feed's text into typed columns: sale day, store
coordinates from the WKT point, money and counts, then adds unit profit and the
state markup. Nothing is filtered or deduplicated: the cleaned table has exactly
the raw table's rows. Because the whole cleaning is made of built-in
expressions, Catalyst prunes every derived column a downstream query does not
use and pushes filters on untouched columns into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.parsing import (
    LITRES_TYPE,
    MONEY_TYPE,
    parse_count,
    parse_litres,
    parse_money,
    parse_sale_date,
    point_latitude,
    point_longitude,
)
from salescope.functions.rounding import percent_change

UNKNOWN = "UNKNOWN"

# Columns whose NULL becomes the text sentinel, and measures whose NULL becomes 0.
TEXT_DEFAULTS = {"county": UNKNOWN, "category_name": UNKNOWN, "vendor_name": UNKNOWN}
MEASURE_DEFAULTS = {"bottles_sold": "0", "sale_dollars": "0", "volume_sold_liters": "0"}

CLEANED_COLUMNS = [
    "invoice_line",
    "sale_date",
    "store_number",
    "store_name",
    "address",
    "city",
    "zip_code",
    "store_location",
    "county_number",
    "county",
    "category",
    "category_name",
    "vendor_number",
    "vendor_name",
    "item_number",
    "item_description",
    "pack",
    "bottle_volume_ml",
    "state_bottle_cost",
    "state_bottle_retail",
    "bottles_sold",
    "sale_dollars",
    "volume_sold_liters",
    "ingested_at",
    "longitude",
    "latitude",
    "unit_profit",
    "markup_pct",
]


def unit_profit(retail, cost):
    """Retail minus cost per bottle; NULL if either is NULL."""
    return (retail - cost).cast(MONEY_TYPE)


def markup_pct(retail, cost):
    """100 x (retail - cost) / cost, half away from zero to 2 places, when cost > 0.

    A NULL or non-positive cost gives 0; a positive cost with a NULL retail gives NULL.
    """
    return F.when(cost > 0, percent_change(retail, cost)).otherwise(F.lit(0).cast(MONEY_TYPE))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Cleaned invoice lines: one row per raw row, typed and enriched.

    Text columns stay as delivered. NULL county, category and vendor names become
    ``UNKNOWN``; NULL bottles, sale and litres become 0 before parsing, so text
    that cannot be read (``n/a``, ``$1,234.50``) stays NULL.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in {**TEXT_DEFAULTS, **MEASURE_DEFAULTS}.items()}
    # Read in a step before, so that profit and markup don't parse the same text many times.
    priced = raw.withColumns({c: parse_money(c) for c in ("state_bottle_cost", "state_bottle_retail")})
    cost, retail = F.col("state_bottle_cost"), F.col("state_bottle_retail")
    typed = {
        "sale_date": parse_sale_date("sale_date"),
        "county": filled["county"],
        "category_name": filled["category_name"],
        "vendor_name": filled["vendor_name"],
        "bottles_sold": parse_count(filled["bottles_sold"]),
        "sale_dollars": parse_money(filled["sale_dollars"]),
        "volume_sold_liters": parse_litres(filled["volume_sold_liters"]),
        "longitude": point_longitude("store_location"),
        "latitude": point_latitude("store_location"),
        "unit_profit": unit_profit(retail, cost),
        "markup_pct": markup_pct(retail, cost),
    }
    return priced.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in CLEANED_COLUMNS])


def store_points(raw: DataFrame) -> DataFrame:
    """Longitude and latitude read from each distinct non-NULL store location text."""
    return (
        raw.select("store_location")
        .where(F.col("store_location").isNotNull())
        .distinct()
        .select(
            "store_location",
            point_longitude("store_location").alias("longitude"),
            point_latitude("store_location").alias("latitude"),
        )
    )


__all__ = [
    "CLEANED_COLUMNS",
    "LITRES_TYPE",
    "MONEY_TYPE",
    "UNKNOWN",
    "clean_sales",
    "markup_pct",
    "store_points",
    "unit_profit",
]


# DuckDB statement of the cleaned lines over the raw ``liquor_invoices`` view.
# Money is rounded in integer units; DuckDB rounds when casting decimals to
# integers, so counts are truncated explicitly.
CLEANED_LINES_SQL = r"""
SELECT invoice_line, sale_date, store_number, store_name, address, city, zip_code,
       store_location, county_number, county, category, category_name, vendor_number,
       vendor_name, item_number, item_description, pack, bottle_volume_ml,
       state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars,
       volume_sold_liters, ingested_at, longitude, latitude,
       CAST(state_bottle_retail - state_bottle_cost AS DECIMAL(18,2)) AS unit_profit,
       CASE WHEN state_bottle_cost > 0 THEN CAST(
              sign(state_bottle_retail - state_bottle_cost)
              * ((2 * abs(CAST((state_bottle_retail - state_bottle_cost) * 100 AS HUGEINT)) * 10000
                  + CAST(state_bottle_cost * 100 AS HUGEINT))
                 // (2 * CAST(state_bottle_cost * 100 AS HUGEINT))) / 100 AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS markup_pct
FROM (
  SELECT invoice_line,
         CAST(coalesce(try_strptime(trim(sale_date), '%m/%d/%Y'),
                       try_strptime(trim(sale_date), '%Y-%m-%d')) AS DATE) AS sale_date,
         store_number, store_name, address, city, zip_code, store_location, county_number,
         coalesce(county, 'UNKNOWN') AS county, category,
         coalesce(category_name, 'UNKNOWN') AS category_name, vendor_number,
         coalesce(vendor_name, 'UNKNOWN') AS vendor_name, item_number, item_description,
         pack, bottle_volume_ml,
         TRY_CAST(replace(state_bottle_cost, '$', '') AS DECIMAL(18,2)) AS state_bottle_cost,
         TRY_CAST(replace(state_bottle_retail, '$', '') AS DECIMAL(18,2)) AS state_bottle_retail,
         TRY_CAST(trunc(TRY_CAST(coalesce(bottles_sold, '0') AS DECIMAL(38,18))) AS INTEGER) AS bottles_sold,
         TRY_CAST(replace(coalesce(sale_dollars, '0'), '$', '') AS DECIMAL(18,2)) AS sale_dollars,
         TRY_CAST(coalesce(volume_sold_liters, '0') AS DECIMAL(18,3)) AS volume_sold_liters,
         ingested_at,
         TRY_CAST(nullif(regexp_extract(store_location, 'POINT \((-?\d+\.\d+)', 1), '') AS DOUBLE) AS longitude,
         TRY_CAST(nullif(regexp_extract(store_location, 'POINT \(-?\d+\.\d+ (-?\d+\.\d+)', 1), '') AS DOUBLE) AS latitude
  FROM liquor_invoices
)
"""


def with_cleaned(sql: str) -> str:
    """Prefix a DuckDB statement over ``cleaned`` with the cleaned-lines definition."""
    return f"WITH cleaned AS ({CLEANED_LINES_SQL})\n{sql}"


STORE_POINTS_SQL = r"""
SELECT store_location,
       TRY_CAST(nullif(regexp_extract(store_location, 'POINT \((-?\d+\.\d+)', 1), '') AS DOUBLE) AS longitude,
       TRY_CAST(nullif(regexp_extract(store_location, 'POINT \(-?\d+\.\d+ (-?\d+\.\d+)', 1), '') AS DOUBLE) AS latitude
FROM (SELECT DISTINCT store_location FROM liquor_invoices WHERE store_location IS NOT NULL)
"""

CLEAN_SALES_LOAD_SQL = with_cleaned("SELECT * FROM cleaned")
