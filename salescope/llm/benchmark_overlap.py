"""Benchmark decontamination: find copies of benchmark items inside documents.

A window as long as a benchmark item slides over each document, and its shingles are
summed up in a 64-bit SimHash, which differs in few bits for similar texts. The items'
fingerprints are cut into four blocks: two fingerprints within the radius differ in no
block by more than a quarter of it, so looking each block up in a table of its near
values finds every item within the radius. An exact comparison of the shingles, weighted
by how often they occur, then verifies each candidate.

A window that matches must hold most of an item's shingles. Places without enough
shingles of the benchmark are therefore passed over; no match can lie there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows
from salescope.llm.shingles import SHINGLE_WORDS, shingle_hashes, words_of
from salescope.sources.tables import read_table

SIMILARITY = 0.8
# Bits in which fingerprints of a match may differ, and the blocks they are cut into.
RADIUS = 19
BLOCKS = 4
# Benchmark items sent to the executors at once; more are searched for in further passes.
ITEMS_AT_ONCE = 2000

MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, similarity double"

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bit_signs(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 signs, +1 or -1, for the bits of each hash."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash of each row of summed signs, as four 16-bit blocks."""
    return np.packbits(sums > 0, axis=1).view("<u2")


def similarity(a: Counter, b: Counter) -> float:
    """Shared over total weight of two weighted shingle sets."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


@dataclass
class Items:
    """Benchmark items with equally many shingles, and the tables that find them."""

    size: int
    ids: list[int | None]
    shingles: list[Counter]
    prints: np.ndarray

    def __post_init__(self) -> None:
        values = np.arange(1 << 16, dtype=np.uint16)
        self.near = [
            np.packbits(np.bitwise_count(values[:, None] ^ self.prints[None, :, k]) <= RADIUS // BLOCKS, axis=1)
            for k in range(BLOCKS)
        ]

    def candidates(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) with fingerprints within the radius."""
        found = self.near[0][windows[:, 0]]
        for k in range(1, BLOCKS):
            found = found | self.near[k][windows[:, k]]
        window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(self.ids)))
        apart = np.bitwise_count(windows[window] ^ self.prints[item]).sum(axis=1)
        yield from zip(window[apart <= RADIUS].tolist(), item[apart <= RADIUS].tolist())


def group_items(rows: list[tuple[int | None, str | None]]) -> list[Items]:
    """Benchmark items by their number of shingles; those under five words are left out."""
    by_size: dict[int, list[tuple[int | None, np.ndarray]]] = {}
    for item_id, text in rows:
        words = words_of(text)
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words)
            by_size.setdefault(len(hashes), []).append((item_id, hashes))
    return [
        Items(
            size,
            [item_id for item_id, _ in items],
            [Counter(hashes.tolist()) for _, hashes in items],
            fingerprints(np.stack([bit_signs(hashes).sum(axis=0) for _, hashes in items])),
        )
        for size, items in sorted(by_size.items())
    ]


def search(rows: list[tuple[int | None, str | None]], least: float = SIMILARITY) -> Callable:
    """A function of (doc_id, text) that yields the best window for each item found."""
    groups = group_items(rows)
    known = np.unique(np.fromiter((h for g in groups for shingles in g.shingles for h in shingles), np.uint64))

    def matches(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        words = words_of(text)
        if len(words) < SHINGLE_WORDS or not len(known):
            return
        hashes = shingle_hashes(words)
        at = np.searchsorted(known, hashes)
        hits = known[np.minimum(at, len(known) - 1)] == hashes
        if not hits.any():
            return
        hit_sums = np.concatenate([[0], np.cumsum(hits)])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        sign_sums = None
        for number, group in enumerate(groups):
            size = min(group.size, len(hashes))
            starts = np.flatnonzero(hit_sums[size:] - hit_sums[:-size] >= least * group.size - 1e-9)
            if not len(starts):
                continue
            if sign_sums is None:
                sign_sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bit_signs(hashes), axis=0)])
            windows = fingerprints(sign_sums[starts + size] - sign_sums[starts])
            for window, item in group.candidates(windows):
                start = int(starts[window])
                alike = similarity(Counter(hashes[start : start + size].tolist()), group.shingles[item])
                if alike >= least and alike > best.get((number, item), (0.0,))[0]:
                    best[number, item] = alike, start, start + size + SHINGLE_WORDS - 1
        if best:
            spans = [m.span() for m in WORD.finditer(text)]
            for (number, item), (alike, start, end) in best.items():
                yield doc_id, groups[number].ids[item], spans[start][0], spans[end - 1][1], alike

    return matches


def passes(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The rows (item_id, text) of the benchmark, about ``ITEMS_AT_ONCE`` at a time."""
    items = benchmark.select("item_id", "text")
    count = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        yield [tuple(row) for row in items.filter(part == k).collect()]


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Each benchmark item (item_id, text) found in each row of ``docs`` (doc_id, text).

    Returns the characters of the window most similar to the item. Items reach the
    executors in passes, each over all documents. NULL and empty texts match nothing,
    nor do items of fewer than five words, which ordinary text repeats by chance.
    Repeated documents and items are reported each. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    found = [map_rows(texts, lambda items=items: search(items, least), MATCHES) for items in passes(benchmark)]
    return reduce(DataFrame.unionByName, found)


def holds_none_of(items: list[tuple], least: float) -> Callable[[str], Column]:
    """A function of a text column: whether the text holds none of the items."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = search(items, least)
        for texts in batches:
            yield pd.Series([next(matches(None, text), None) is None for text in texts], dtype=bool)

    return clean


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns are kept."""
    for items in passes(benchmark):
        docs = docs.filter(holds_none_of(items, least)("text"))
    return docs


def benchmark_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_copies(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
