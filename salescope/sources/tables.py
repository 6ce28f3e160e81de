"""Table readers.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table. The
raw invoice feed keeps all of its text untouched; only ``ingested_at`` is
normalised to Spark's session timestamp type so the feed reads the same whether
it arrives as Parquet or CSV.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files whose header is read at the same time.
HEADERS_AT_ONCE = 16

# Raw invoice line as delivered by the sales feed, in delivery column order.
RAW_INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_line", T.StringType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("store_number", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("county_number", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("vendor_number", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("item_number", T.LongType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("pack", T.IntegerType()),
        T.StructField("bottle_volume_ml", T.IntegerType()),
        T.StructField("state_bottle_cost", T.StringType()),
        T.StructField("state_bottle_retail", T.StringType()),
        T.StructField("bottles_sold", T.StringType()),
        T.StructField("sale_dollars", T.StringType()),
        T.StructField("volume_sold_liters", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_INVOICE_COLUMNS = [f.name for f in RAW_INVOICE_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform_invoices(df: DataFrame) -> DataFrame:
    """Project a raw invoice frame onto the declared schema, in column order."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_INVOICE_SCHEMA.fields]
    )


def read_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``liquor_invoices`` feed, every row and every text value as delivered."""
    raw = read_table(spark, tables_dir, "liquor_invoices")
    return conform_invoices(raw)


# Column headers of the state's public export, which has no delivery time.
PUBLIC_HEADERS = {
    "Invoice/Item Number": "invoice_line",
    "Date": "sale_date",
    "Store Number": "store_number",
    "Store Name": "store_name",
    "Address": "address",
    "City": "city",
    "Zip Code": "zip_code",
    "Store Location": "store_location",
    "County Number": "county_number",
    "County": "county",
    "Category": "category",
    "Category Name": "category_name",
    "Vendor Number": "vendor_number",
    "Vendor Name": "vendor_name",
    "Item Number": "item_number",
    "Item Description": "item_description",
    "Pack": "pack",
    "Bottle Volume (ml)": "bottle_volume_ml",
    "State Bottle Cost": "state_bottle_cost",
    "State Bottle Retail": "state_bottle_retail",
    "Bottles Sold": "bottles_sold",
    "Sale (Dollars)": "sale_dollars",
    "Volume Sold (Liters)": "volume_sold_liters",
}


def files_by_header(reader: DataFrameReader, spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path``, grouped by the columns that their header lines name.

    Only the header of each file is read here, of several files at a time.
    """
    found = spark.read.format("binaryFile").load(path).where("length > 0").select("path").orderBy("path")
    files = [row.path for row in found.collect()]
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(lambda file: reader.csv(file).columns, files)):
            layouts.setdefault(tuple(columns), []).append(file)
    return layouts


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_INVOICE_SCHEMA,
    headers: dict[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the raw sales export (CSV files with a header line) under a declared schema.

    Columns are found by the header of each file, in any order; ``headers`` maps the files'
    headers to column names (``PUBLIC_HEADERS`` for the public export), and columns it
    doesn't name are NULL. A file that lacks one of them fails before any row is read.
    Files with the same header are read together. Quoted fields may hold commas, doubled
    quotes and line breaks; surrounding spaces are kept, an unquoted empty field is NULL
    and ``""`` is the empty string.

    Line breaks inside fields mean that a task reads a whole file, so large exports should
    arrive as many files, or with ``line_breaks=False`` if they are known to have none.
    """
    from salescope.sources.sinks import EMPTY_MARKER, restore_empty_strings

    headers = headers or {name: name for name in schema.names}
    reader = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_MARKER)
        .option("enforceSchema", False)
    )
    layouts = files_by_header(reader, spark, path)
    if not layouts:
        raise ValueError(f"no CSV file with a header at {path}")
    for columns, files in layouts.items():
        if missing := sorted(set(headers) - set(columns)):
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
    types = {header: schema[name].dataType for header, name in headers.items()}
    named = {name: F.col(f"`{header}`") for header, name in headers.items()}
    wanted = [named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    parts = [
        reader.schema(T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns]))
        .csv(files)
        .select(*wanted)
        for columns, files in layouts.items()
    ]
    return restore_empty_strings(reduce(DataFrame.unionByName, parts))
