"""N-gram Jaccard join: link documents that share most of their word shingles.

Documents with the same shingles form one class, and classes meet in a prefix tree of
their sets. Trees are built for small groups that hold every possible partner of their
members, found in two steps from the same rule: of two similar sets, the few shingles
that come first in any common order can't all be missing from the other set.

1. In the order of the hashes, a class with a partner shares a number of its first
   shingles with other classes. This needs a fifth of the shingles and leaves few classes.
2. Among those, whole sets are ordered by how rare their shingles are. Classes that share
   one of their rarest are possible partners, and what links them forms a group.

Texts that merely quote the same passage share frequent shingles only, so they stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.batches import map_groups, map_rows
from salescope.llm.components import connected_components
from salescope.llm.shingle_trie import ShingleTrie
from salescope.llm.shingles import shingle_set
from salescope.sources.tables import read_table

PERCENT = 80
# Classes must share one in so many shingles more than a single one in the first step.
EXTRA = 20
# Size of the map that marks the chosen texts.
KEY_BITS = 1 << 23
# Shingles in one tree; a larger group is cut into parts, and each two parts share a tree.
TREE_SHINGLES = 4_000_000


def first_shingles(n: Column | int, percent: int) -> Column | int:
    """How many shingles may be missing from a similar set, and one more."""
    return n - -(-n * percent // 100) + 1


def class_key(shingles: np.ndarray) -> int | None:
    """64-bit key of a set of shingles; None if it is empty."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, text_key, n, known) of sets (text_key, n, first).

    A shingle that several sets of a batch hold is sent on once, without a text_key, so
    even the most frequent shingle has one row for each batch. The sets' own rows carry
    how many such shingles they have.
    """
    for batch in batches:
        keys, n, first = batch.columns
        owner = np.repeat(np.arange(len(keys)), np.diff(first.offsets))
        shingles, at, which, counts = np.unique(
            first.flatten(), return_index=True, return_inverse=True, return_counts=True
        )
        alone = counts == 1
        known = np.bincount(owner[~alone[which]], minlength=len(keys))
        holder = owner[at[alone]]
        yield from pa.Table.from_arrays(
            [
                pa.chunked_array([shingles[alone], shingles[~alone], keys]),
                pa.chunked_array([keys.take(holder), pa.nulls(int((~alone).sum()), pa.int64()), keys]),
                pa.chunked_array([n.take(holder), pa.nulls(int((~alone).sum()), pa.int32()), n]),
                pa.chunked_array([pa.nulls(len(holder), pa.int64()), pa.nulls(int((~alone).sum()), pa.int64()), known]),
            ],
            names=["shingle", "text_key", "n", "known"],
        ).to_batches()


def possible_classes(docs: DataFrame, percent: int) -> DataFrame:
    """(text_key) of one text for each class that may have a similar one."""

    def rows(text_key: int, text: str | None) -> Iterator[tuple]:
        shingles = shingle_set(text)
        if n := len(shingles):
            first = first_shingles(n, percent) - 1 + -(-n // EXTRA)
            yield class_key(shingles), text_key, n, shingles[:first].view(np.int64)

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    sets = map_rows(texts, lambda: rows, "class bigint, text_key bigint, n int, first array<bigint>")
    classes = sets.groupBy("class").agg(F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first("first").alias("first"))
    listed = classes.select("text_key", "n", "first").mapInArrow(
        list_shingles, "shingle bigint, text_key bigint, n int, known bigint"
    )
    elsewhere = (F.count("*").over(Window.partitionBy("shingle")) > 1).cast("bigint")
    # The smallest similar set has percent of n shingles, and shares as many as it has extra.
    return (
        listed.withColumn("shared", F.coalesce("known", elsewhere))
        .filter("text_key is not null and shared > 0")
        .groupBy("text_key")
        .agg(F.sum("shared").alias("shared"), F.first("n").alias("n"))
        .filter(F.col("shared") >= F.ceil(F.ceil(F.col("n") * percent / 100) / EXTRA))
        .select("text_key")
    )


def may_be_among(keys: DataFrame) -> Callable[[str], Column]:
    """A function of a key column that is false only for keys missing from ``keys``.

    The keys set bits of a map of fixed size, which spares a later join most of the other
    rows. The more keys there are, the more rows pass; none is lost.
    """
    bit = F.pmod(F.xxhash64(keys.columns[0]), F.lit(KEY_BITS))
    marks = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 32").alias("word"))
    words = np.zeros(KEY_BITS // 32, np.int64)
    for word, bits in marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))"))).collect():
        words[word] = bits

    @F.pandas_udf("boolean")
    def marked(bits: pd.Series) -> pd.Series:
        return pd.Series((words[bits // 32] >> (bits % 32)) & 1 == 1)

    return lambda key: marked(F.pmod(F.xxhash64(key), F.lit(KEY_BITS)))


def shingle_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(class, n, shingles) of the chosen texts."""

    def rows(text: str) -> Iterator[tuple]:
        shingles = shingle_set(text)
        yield class_key(shingles), len(shingles), shingles.tobytes()

    chosen = chosen.checkpoint()
    texts = docs.filter(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_key"), "text")
    texts = texts.filter(may_be_among(chosen)("text_key")).groupBy("text_key").agg(F.first("text").alias("text"))
    return map_rows(texts.join(chosen, "text_key").select("text"), lambda: rows, "class bigint, n int, shingles binary")


def possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join each class to all its possible partners."""

    def rows(key: int, n: int, shingles: bytes) -> Iterator[tuple]:
        yield key, n, np.frombuffer(shingles, np.int64)

    arrays = map_rows(sets.select("class", "n", "shingles"), lambda: rows, "class bigint, n int, shingles array<bigint>")
    listed = arrays.select("class", "n", F.explode("shingles").alias("shingle"))
    counts = listed.groupBy("shingle").count().filter("count > 1")
    of_class = Window.partitionBy("class")
    missing = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    unique = F.col("n") - F.count("*").over(of_class)
    rare = (
        listed.join(counts, "shingle")
        .withColumn("room", missing - unique)
        .withColumn("rank", F.row_number().over(of_class.orderBy("count", "shingle")))
        .filter("rank <= room")
        .select("class", "shingle")
        .checkpoint()
    )
    least = rare.groupBy("shingle").agg(F.min("class").alias("b"))
    return rare.join(least, "shingle").select(F.col("class").alias("a"), "b").distinct()


def similar_classes(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar classes, enough to connect all that are."""
    members = sets.join(groups.withColumnsRenamed({"node": "class", "component": "group"}), "class")
    parts = members.groupBy("group").agg(F.ceil(F.sum("n") / TREE_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    every = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("one"), F.greatest("part", other).alias("two")),
    )
    trees = (
        members.join(parts, "group")
        .withColumn("part", part)
        .withColumn("tree", F.explode(every))
        .select("group", "tree.one", "tree.two", "class", "shingles")
    )

    def rows(tree: list[tuple]) -> Iterator[tuple]:
        if len(tree) > 1:
            keys = [row[3] for row in tree]
            found = ShingleTrie([np.frombuffer(row[4], np.uint64) for row in tree]).components(percent)
            yield from ((key, keys[root]) for key, root in zip(keys, found) if key != keys[root])

    return map_groups(trees, ["group", "one", "two"], rows, "a bigint, b bigint")


def document_classes(docs: DataFrame, percent: int) -> DataFrame:
    """Each row's doc_id, ``row_key``, ``n_shingles``, ``component`` and ``component_id``."""
    sets = shingle_sets(docs, possible_classes(docs, percent)).checkpoint()
    groups = connected_components(possible_partners(sets, percent))
    linked = connected_components(similar_classes(sets, groups, percent))

    def rows(doc_id: int | None, row_key: int, text: str | None) -> Iterator[tuple]:
        shingles = shingle_set(text)
        yield doc_id, row_key, len(shingles), class_key(shingles)

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    members = map_rows(texts, lambda: rows, "doc_id bigint, row_key bigint, n_shingles bigint, class bigint").checkpoint()
    named = (
        members.filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(F.min("doc_id").alias("least"))
        .join(linked.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    components = named.select("class", "component").join(smallest, "component")
    return members.join(components, "class", "left").drop("class")


def join_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Number of shingles and component of each row of ``docs`` (doc_id, text).

    Two documents are linked if they share ``percent`` or more of the shingles that they
    hold together; ``component_id`` is the smallest doc_id that links lead to. NULL and
    empty texts hold no shingles and link with nothing. Repeated rows are returned each;
    NULL ids never name a component. Other columns are ignored.
    """
    return document_classes(docs, percent).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_component(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest doc_id.

    Rows without a word are no copies of anything and all stay. All columns are kept.
    """
    classes = document_classes(docs, percent).filter("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    chosen = classes.groupBy("component").agg(first.alias("row_key")).select("row_key")
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # The rows' own columns travel in one struct, so none can clash with the key.
    keyed = docs.filter(has_word).select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    kept = keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
    return kept.unionByName(docs.filter(~has_word))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document among those that share 80% of their shingles."""
    return join_documents(read_table(spark, tables, "documents"))
