"""Periodic runs: find passages that repeat the same few words over and over.

A run is a stretch of words that equals itself moved by its period. Blocks whose length is a
power of two are looked up among their own occurrences: in a run, a block comes again one
period further on or further back. All occurrences of a block are neighbours in the suffix
array, and a wavelet tree over the array gives the next and the previous one without a look
at the others. Their distance is a candidate for the period, and comparing the words around
it gives the whole run. A run of four periods or more holds, for the power of two between
its period and twice the period, a block that finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows

MIN_WORDS = 6
MIN_PERIODS = 4
# Words of several texts that are searched together.
BATCH_WORDS = 100_000

RUN = "struct<start:bigint,length:bigint,period:bigint>"
SCHEMA = f"doc_id bigint, runs array<{RUN}>, strongest {RUN}, collapsed string"


class WaveletTree:
    """Order statistics over any range of an array of different numbers below its size."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(int(len(values)).bit_length())):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, first: np.ndarray, last: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers in each range [first, last) are smaller than ``than``."""
        count = np.zeros(len(than), np.int64)
        for bit, zeros in self.levels:
            a, b, one = zeros[first], zeros[last], (than >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return count

    def smallest(self, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number at ``place``, from 0, of each range in ascending order."""
        value = np.zeros(len(place), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[first], zeros[last]
            one = place >= b - a
            value |= one.astype(np.int64) << bit
            place = np.where(one, place - (b - a), place)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return value


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``words``, and the occurrences of repeated blocks in it.

    ``words`` are numbers from 0; those that end a text occur once. For each power of two
    from 2 on there is an entry (size, start, first, last): a block at a multiple of its
    size, and the range of the array that holds its occurrences. The order by the first words
    of each suffix is refined from one power to the next, only where it still has ties.
    """
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.empty(len(words), np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    blocks, size = [], 1
    sizes = np.bincount(rank, minlength=len(words))
    tied = np.flatnonzero(sizes[rank] > 1)
    while len(tied):
        # A tied block holds no end of a text, so another one follows it.
        tied = tied[np.argsort(rank[tied] * len(words) + rank[tied + size], kind="stable")]
        old, following = rank[tied], rank[tied + size]
        group = np.concatenate([[True], old[1:] != old[:-1]])
        fresh = group | np.concatenate([[True], following[1:] != following[:-1]])
        place = np.arange(len(tied))
        rank[tied] = old + (place[fresh][np.cumsum(fresh) - 1] - place[group][np.cumsum(group) - 1])
        size *= 2
        ends = np.append(place[fresh][1:], len(tied))
        count = (ends - place[fresh])[np.cumsum(fresh) - 1]
        aligned = (count > 1) & (tied % size == 0)
        start = tied[aligned]
        blocks.append((size, start, rank[start], rank[start] + count[aligned]))
        tied = tied[count > 1]
    suffixes = np.empty(len(words), np.int64)
    suffixes[rank] = np.arange(len(words))
    return suffixes, blocks


def matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those one period further on."""
    count, size = 0, 64
    while True:
        if step > 0:
            a = words[at + count : at + count + size]
            b = words[at + count + period : at + count + period + size]
            differs = np.flatnonzero(a[: len(b)] != b)
        else:
            low = max(0, at + 1 - count - size)
            a, b = words[low : at + 1 - count], words[low + period : at + 1 - count + period]
            differs = np.flatnonzero((a != b)[::-1])
        if len(differs):
            return count + int(differs[0])
        if len(b) < size:
            return count + len(b)
        count, size = count + size, 2 * size


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    ``words`` hold one or more texts; each ends with a number that occurs nowhere else.
    """
    suffixes, blocks = sorted_suffixes(words)
    if not blocks:
        return []
    tree, candidates = WaveletTree(suffixes), []
    for size, start, first, last in blocks:
        place = tree.smaller(first, last, start)
        for step in (1, -1):
            has = (place + step >= 0) & (place + step < last - first)
            distance = step * (tree.smallest(first[has], last[has], place[has] + step) - start[has])
            near = (distance >= size // 2) & (distance < size)
            block = start[has][near]
            candidates += zip(distance[near].tolist(), (block if step > 0 else block - distance[near]).tolist())
    runs, reached = [], (0, 0)
    for period, at in sorted(candidates):
        if (period, at) < reached:
            continue
        start = at - matching(words, at - 1, period, -1)
        length = at - start + matching(words, at, period, 1) + period
        reached = (period, start + length - period)
        if length >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.append((start, length, period))
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that repeat the first period of a run, joined by spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept)]).decode()


def periodic_runs(docs: DataFrame, batch_words: int = BATCH_WORDS) -> DataFrame:
    """Runs of each row of ``docs`` (doc_id, text), and its text with each run cut to one period.

    Words are parted by ASCII white space and numbered from 0. ``runs`` holds every stretch of
    at least six words and four periods that no neighbouring word extends, with its smallest
    period, by start and period. ``strongest`` is the run with most periods, of equal ones the
    first, and NULL without runs. NULL and empty texts have no words. Repeated rows are
    searched one by one, other columns are ignored, and an empty table gives an empty one. A
    text is searched whole, with about 200 bytes of memory for each of its words.
    """

    def make():
        held: list[tuple[int | None, list[bytes]]] = []
        waiting = 0

        def search() -> Iterator[tuple]:
            known: dict[bytes, int] = {}
            numbers = [known.setdefault(w, len(known)) for _, words in held for w in (*words, None)]
            ends = np.cumsum([len(words) + 1 for _, words in held])
            joined = np.array(numbers)
            joined[ends - 1] = len(known) + np.arange(len(held))
            found = find_runs(joined)
            of_text = np.searchsorted(ends, [start for start, _, _ in found], side="right").tolist()
            runs: list[list[tuple[int, int, int]]] = [[] for _ in held]
            for text, (start, length, period) in zip(of_text, found):
                runs[text].append((start - int(ends[text]) + len(held[text][1]) + 1, length, period))
            for (doc_id, words), own in zip(held, runs):
                best = max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                named = [dict(zip(("start", "length", "period"), run)) for run in (*own, *filter(None, [best]))]
                yield doc_id, named[: len(own)], named[-1] if own else None, collapse(words, own)
            held.clear()

        def rows(doc_id: int | None, text: str | None, ended: bool) -> Iterator[tuple]:
            nonlocal waiting
            if not ended:
                held.append((doc_id, (text or "").encode().split()))
                waiting += len(held[-1][1]) + 1
            if held and (ended or waiting >= batch_words):
                yield from search()
                waiting = 0

        return rows

    return map_rows(docs.select("doc_id", "text", F.lit(False)), make, SCHEMA, last=(None, None, True))


def run_digests(found: DataFrame) -> DataFrame:
    """One row of numbers and digests for each row of ``periodic_runs``."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.*",
        F.call_function("div", 1000 * F.col("strongest.length"), F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
