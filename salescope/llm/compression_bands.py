"""Quality rules: reject texts that compress too well or too badly.

A text that repeats itself shrinks to a few hundredths of its size, and random
characters hardly shrink at all; prose lies between. The usual ratio depends on the
length, since a short text gives the compressor little to refer back to, so each
length has its own band. The whole text is held against its band, and so is each
fixed-size chunk, which finds junk that a long text would average away.

Texts of poor quality use few words over and over, and shrink a little more than good
ones of their length. Where labelled documents show this, the lower limits for whole
texts are fitted on a bounded sample of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows
from salescope.sources.tables import read_table

# From this many bytes on: lowest and highest compressed share of the size (level 3).
BANDS = (
    (0, 0.00, 9.99),
    (100, 0.45, 1.20),
    (200, 0.35, 1.00),
    (400, 0.28, 0.88),
    (800, 0.25, 0.80),
    (1600, 0.22, 0.72),
    (6400, 0.20, 0.68),
)
CHUNK_BYTES = 4096
# Share of a text's chunks that may lie outside their bands.
BAD_CHUNKS = 0.2

# Labelled documents that limits are fitted on, and how many good ones a length needs for it.
LABELLED = 20_000
FEWEST_GOOD = 30
# Poor texts that must be rejected to make up for one good text lost.
GOOD_WEIGHT = 5

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def repeated_line_count(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def repeated_word_count(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words lying in a window of ``size`` words that occurs twice or more."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    window, span = word, len(numbers)
    for k in range(1, size):
        if span * len(numbers) >= 2**63:
            window = np.unique(window, return_inverse=True)[1]
            span = len(words)
        window = window[: len(words) - k] * len(numbers) + word[k:]
        span *= len(numbers)
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    inside = np.zeros(len(words), bool)
    for k in range(size):
        inside[k : k + count] |= repeated
    return int(inside.sum())


def band_of(size: int, bands: tuple = BANDS) -> tuple[int, float, float]:
    """The band for texts of ``size`` bytes."""
    return bands[bisect_right(bands, size, key=lambda band: band[0]) - 1]


def in_band(size: int, compressed: int, bands: tuple = BANDS) -> bool:
    """Whether a text of ``size`` bytes compresses as texts of its length should."""
    _, low, high = band_of(size, bands)
    return low * size <= compressed <= high * size


def judge(bands: tuple = BANDS, chunk_bytes: int = CHUNK_BYTES, bad_chunks: float = BAD_CHUNKS) -> Callable:
    """A function of (doc_id, text) that yields the text's row of measures and verdict.

    ``bands`` are those of whole texts; chunks are held against the wider ``BANDS``.
    """
    compress = zstandard.ZstdCompressor(level=3).compress

    def rows(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        text = text or ""
        data = text.encode()
        words = data.split()
        word_chars = len(text) - sum(map(text.count, WHITE))
        repeats = repeated_word_count(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
        whole = len(compress(data))
        chunks = [data[k : k + chunk_bytes] for k in range(0, len(data), chunk_bytes)]
        bad = sum(not in_band(len(c), len(compress(c))) for c in chunks) / max(1, len(chunks))
        kept = not failed and in_band(len(data), whole, bands) and bad <= bad_chunks
        yield (
            doc_id, len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated_line_count(text),
            repeats, failed, kept, whole / max(1, len(data)), bad,
        )

    return rows


def judge_documents(docs: DataFrame, **limits) -> DataFrame:
    """One row of measures and verdict for each row of ``docs`` (doc_id, text).

    A NULL or empty text has no words and fails. Repeated rows are judged one by one;
    other columns are ignored. An empty table gives an empty one.
    """
    return map_rows(docs.select("doc_id", "text"), lambda: judge(**limits), SCHEMA)


def lowest_ratio(good: np.ndarray, poor: np.ndarray) -> float:
    """The limit that best parts good from poor texts, counted by thousandths of their ratio.

    Among equally good limits it is the middle one.
    """
    lost = GOOD_WEIGHT * np.concatenate([[0], np.cumsum(good)])
    left = poor.sum() - np.concatenate([[0], np.cumsum(poor)])
    best = np.flatnonzero(lost + left == (lost + left).min())
    return float(best[0] + best[-1]) / 2000


def fit_bands(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> tuple:
    """``BANDS`` with lower limits fitted for each doubling of the length.

    ``labels`` (doc_id, quality 0 or 1) tells good from poor documents; ``labelled`` of them
    are used, chosen by a hash of doc_id. Documents that fail the base rules don't count.
    A length with too few good documents, or without poor ones, keeps its limit.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def make() -> Callable:
        measure = judge()

        def rows(quality: int, text: str | None) -> Iterator[tuple]:
            (found,) = measure(None, text)
            if not found[6]:
                yield quality, len(text.encode()).bit_length() - 1, min(int(1000 * found[8]), 1999)

        return rows

    counted = map_rows(texts, make, "quality int, doubling int, ratio int").groupBy("quality", "doubling", "ratio").count()
    counts: dict[int, np.ndarray] = {}
    for quality, doubling, ratio, count in counted.collect():
        counts.setdefault(doubling, np.zeros((2, 2000), np.int64))[int(quality > 0), ratio] += count
    low = {k: lowest_ratio(good, poor) for k, (poor, good) in counts.items() if good.sum() >= FEWEST_GOOD and poor.any()}
    starts = {band[0] for band in BANDS} | {2**k for doubling in low for k in (doubling, doubling + 1)}
    return tuple((s, low.get(s.bit_length() - 1, band_of(s)[1]), band_of(s)[2]) for s in sorted(starts))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document, by bands fitted on the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return judge_documents(docs, bands=fit_bands(docs, read_table(spark, tables, "labels")))
