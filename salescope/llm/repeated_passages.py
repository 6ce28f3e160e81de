"""Substring deduplication: find passages that an earlier document already holds.

Texts are cut into units: lines, and within lines clauses, because a copied passage may
start and end in the middle of a line or a sentence. Units are normalised and hashed,
and each digest keeps its occurrence in the document with the smallest id. The others
are repeats. Neighbouring repeats form a run, and runs of enough words are reported for
removal by their character offsets in the original text; shorter ones are headings,
notices and phrases that texts share without copying each other.

Most units occur once. A first pass shuffles nothing but short digests and marks those that
several documents hold in a map of fixed size. The second pass then hands on only the marked
units, with long digests that tell them apart exactly. They are written to shared storage,
since several steps read them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows
from salescope.llm.ngram_join import may_be_among
from salescope.llm.numbering import sorted_rows
from salescope.session import run_dir
from salescope.sources.tables import read_table

MIN_WORDS = 20

# What stands between two units. A run of white space is looked at once, from its start.
BREAK = re.compile(r"(?<=[.!?,;:])\s+|(?<!\s)\s*\n\s*")
UNITS = "doc bigint, unit int, digest binary, start int, end int, n_words int, again boolean"
# Size of the map that marks short digests of several documents. With very many of them more
# units pass, and none is lost.
MARKS = 1 << 26


def units(text: str | None) -> Iterator[tuple[bytes, int, int, int]]:
    """(normalised unit, start, end, number of words) of a text's units that hold a word."""
    text, start = text or "", 0
    for end, following in [*(m.span() for m in BREAK.finditer(text)), (len(text), len(text))]:
        if words := text[start:end].lower().split():
            yield " ".join(words).encode(), start, end, len(words)
        start = following


def short_digest(digest: bytes) -> int:
    return int.from_bytes(digest[:8]) >> 1


def marked_digests(texts: DataFrame) -> np.ndarray:
    """Bits of the short digests that more than one ``doc`` of ``texts`` (doc, text) holds."""

    def rows(doc: int, text: str | None) -> Iterator[tuple]:
        digests = {short_digest(xxhash.xxh3_128_digest(unit)) for unit, *_ in units(text)}
        yield from ((digest, doc) for digest in digests)

    held = map_rows(texts, lambda: rows, "digest bigint, doc bigint").groupBy("digest")
    several = held.agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first <> last")
    bit = (F.col("digest") % MARKS).alias("bit")
    words = several.select(bit).groupBy(F.expr("bit div 64").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def marked_units(marks: np.ndarray) -> Callable[[int, str | None], Iterator[tuple]]:
    """A function that yields a text's marked units, and those that occurred before in it (``again``)."""

    def rows(doc: int, text: str | None) -> Iterator[tuple]:
        seen = set()
        for number, (unit, start, end, n_words) in enumerate(units(text)):
            digest = xxhash.xxh3_128_digest(unit)
            word, bit = divmod(short_digest(digest) % MARKS, 64)
            if digest in seen or int(marks[word]) >> bit & 1:
                yield doc, number, digest, start, end, n_words, digest in seen
            seen.add(digest)

    return rows


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc, text) of ``docs``, and the doc_id and text_key of each ``doc``.

    A different number stands for each pair of id and text, in the order of the ids with
    NULL last. Where every id has one text, the ids are the numbers and no text is moved.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    pairs = docs.select("doc_id", "text_key", F.col("doc_id").isNull().alias("no_id")).distinct().checkpoint()
    if pairs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.select(F.col("doc_id").alias("doc"), "text"), pairs.select(F.col("doc_id").alias("doc"), "doc_id", "text_key")
    placed, number, _ = sorted_rows(pairs, "no_id", "doc_id", "text_key")
    keys = placed.select(number.alias("doc"), "doc_id", "text_key").checkpoint()
    a, b = docs.alias("a"), keys.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key"))
    return a.join(b, same).select("b.doc", "a.text"), keys


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of repeated units in ``docs`` (doc_id, text), one row for each run.

    Returns doc_id, ``text_key`` (a hash that tells texts of one id apart), ``start`` and
    ``end`` in the original text, ``n_words``, and ``first_doc_id``, the smallest id that
    holds a unit of the run. Different texts of one id, or without an id, are documents of
    their own; rows equal in both count as one. Of equal units within a document the first
    stays. NULL and empty texts hold no units; other columns are ignored.
    """
    texts, keys = numbered(docs)
    marks = texts.sparkSession.sparkContext.broadcast(marked_digests(texts))
    path = run_dir(texts.sparkSession, "repeated_passages")
    map_rows(texts, lambda: marked_units(marks.value), UNITS).write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    shared = (
        found.groupBy("digest")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .filter(F.col("first") != F.col("last"))
        .select("digest", "first")
    )
    elsewhere = found.join(shared, "digest").filter((F.col("doc") != F.col("first")) | F.col("again"))
    within = found.filter("again").join(shared, "digest", "left_anti").withColumn("first", F.col("doc"))
    repeats = elsewhere.unionByName(within).drop("digest", "again").distinct()
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc").orderBy("unit"))
    runs = (
        repeats.withColumn("run", run)
        .groupBy("doc", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            F.sum("n_words").alias("n_words"), F.min("first").alias("first"),
        )
        .filter(F.col("n_words") >= min_words)
    )
    first = keys.select(F.col("doc").alias("first"), F.col("doc_id").alias("first_doc_id"))
    return runs.join(keys, "doc").join(first, "first").select("doc_id", "text_key", "start", "end", "n_words", "first_doc_id")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages, which ``removed`` keeps as original offsets.

    Only texts that may lose a passage are shuffled. Other columns are kept, except for an
    earlier ``removed``.
    """
    docs = docs.drop("removed")
    spans = (
        passages.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
        .withColumn("_row_key", F.xxhash64("_doc_id", "_text_key"))
        .checkpoint()
    )
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", F.xxhash64("text")))
    loses = may_be_among(spans.select("_row_key"))("_row_key")
    ends = F.concat(F.transform("removed", lambda s: s["start"]), F.array(F.char_length("text")))
    starts = F.concat(F.array(F.lit(0)), F.transform("removed", lambda s: s["end"]))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    changed = keyed.filter(loses).join(spans, "_row_key", "left").select(*docs.columns, "removed").withColumn("text", text)
    return changed.unionByName(keyed.filter(~loses).select(*docs.columns), allowMissingColumns=True)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_passages(docs, repeated_passages(docs))
