"""Clean a table of documents and pack it into training sequences, stage by stage.

Each stage works on what the one before kept, written as Parquet in between, so a stage
can be rerun or inspected by itself. Stages up to the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.benchmark_overlap import without_benchmark_copies
from salescope.llm.language_id import in_known_language
from salescope.llm.ngram_join import one_of_each_component
from salescope.llm.sequence_packing import pack_documents
from salescope.llm.surrogates import replace_personal_data, surrogate_key
from salescope.session import run_dir
from salescope.sources.tables import read_table

# Text that a packing task encodes at a time. Executors still hold memory of the stages before.
PACKED_BYTES = 6_000_000


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter, or in no language that the labels show."""
    return in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_component(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_copies(docs, read_table(spark, tables, "benchmark"))


def replace_personal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = replace_personal_data(docs, surrogate_key(spark)).withColumn("n_chars", F.char_length("text").cast("bigint"))
    return replaced.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack_documents(docs, encoded_bytes=PACKED_BYTES)


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one wrote."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
