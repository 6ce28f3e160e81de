"""Writers: Parquet tables and CSV folders for dashboard tools.

Every writer replaces earlier output at its path. CSV uses the doubled-quote
escape so text holding quotes, commas or line breaks reads back unchanged, keeps
surrounding spaces, writes NULL as an empty unquoted field and an empty string
as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# Rows of a CSV file at most: some 150 MB of sale lines.
CSV_FILE_ROWS = 500_000


def write_parquet(
    df: DataFrame, path: str, files: int | None = None, partition_by: list[str] | None = None
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    ``files`` rebalances into that many files with a round-robin shuffle; the
    default keeps the upstream partitioning and skips the shuffle.
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as a CSV folder with one header line per file, replacing earlier output.

    ``files=None`` writes at least one file per partition, so a large table is exported by
    many tasks in parallel. No file then has more than ``CSV_FILE_ROWS`` rows: fields may
    hold line breaks, so whoever reads a file has to read it in one piece.
    """
    writer = df.write
    if files is None:
        writer = writer.option("maxRecordsPerFile", CSV_FILE_ROWS)
    else:
        writer = (df.coalesce(1) if files == 1 else df.repartition(files)).write
    writer.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small result as a one-file CSV folder with a header.

    Only for bounded results (top-n reports, per-tier or per-quarter summaries):
    the final ``coalesce(1)`` runs the last stage in a single task.
    """
    write_csv(df, path, files=1)


# Marker for a quoted empty field while reading: Spark would otherwise read both an
# empty unquoted field (NULL) and ``""`` (empty string) as NULL.
EMPTY_MARKER = "\u0000"


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the read-side empty-string marker back into ``''`` in every string column."""
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with every column as text.

    An empty unquoted field reads as NULL and ``""`` as the empty string.
    """
    reader = spark.read.option("multiLine", True).option("emptyValue", EMPTY_MARKER)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return restore_empty_strings(reader.option("inferSchema", False).csv(path))


def parquet_to_csv(spark: SparkSession, src: str, dst: str, files: int | None = None) -> None:
    """Convert a whole Parquet table to a CSV folder with headers for BI tools.

    By default one file per task, so the conversion runs in parallel; ``files=1``
    funnels the last stage through one task.
    """
    write_csv(spark.read.parquet(src), dst, files=files)
