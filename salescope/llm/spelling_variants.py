"""Spelling variants: group words that differ by one letter under their most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Each word is written down under pairs of trie nodes: the node of what comes before a place
in the word, and the node, in the trie of reversed words, of what comes after it. With one
letter skipped between the two, words that differ in that letter have a pair in common. With
nothing skipped, a word meets those that have one more letter there. So near words are found
by joining on pairs of numbers, without comparing words with each other, and no pair of
nodes has more members than there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import map_groups, map_rows
from salescope.llm.numbering import sorted_rows

# Latin letters, with U+00D7 and U+00F7 between them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A form is at least so many times as frequent as its variant.
RATIO = 2
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

ENTRIES = "before binary, after binary, letter int, ends_run boolean, number bigint, n bigint"
NEAR = "number bigint, n_near bigint, best struct<n:bigint,order:bigint>"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in ``docs`` (text) that are long and frequent enough.

    Words are runs of Latin letters, with A-Z in lower case. Tasks add up their own words
    first, so a frequent word has few rows to shuffle.
    """

    def make():
        counts: Counter[str] = Counter()

        def rows(text: str | None, ended: bool) -> Iterator[tuple]:
            if text:
                counts.update(WORD.findall(text.encode().lower().decode()))
            if ended or len(counts) > COUNTED_WORDS:
                yield from ((word, n) for word, n in counts.items() if len(word) >= min_letters)
                counts.clear()

        return rows

    counted = map_rows(docs.select("text", F.lit(False)), make, "word string, n bigint", last=(None, True))
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(letters: bytes) -> list[bytes]:
    """Number of each node on a word's way through the trie, from the root.

    A node's number is a 128-bit hash of its parent's and its letter, so equal beginnings
    have equal numbers wherever they are computed.
    """
    nodes = [b""]
    for letter in letters:
        nodes.append(xxhash.xxh3_128_digest(nodes[-1] + bytes([letter])))
    return nodes


def node_pairs(number: int, word: str, n: int) -> Iterator[tuple]:
    """A word's entries, with each letter skipped and with each gap; ``letter`` is -1 for gaps.

    Skipping any letter of a run of equal ones gives the same shorter word, so only the last
    of the run (``ends_run``) stands for an inserted letter.
    """
    letters = word.encode("latin-1")
    before, after = trie_nodes(letters), trie_nodes(letters[::-1])[::-1]
    for k in range(len(letters) + 1):
        yield before[k], after[k], -1, True, number, n
    for k, letter in enumerate(letters):
        yield before[k], after[k + 1], letter, letters[k + 1 : k + 2] != letters[k : k + 1], number, n


def near_members(members: list[tuple]) -> Iterator[tuple]:
    """For each word of a pair of nodes: how many are near it there, and the most frequent one."""
    if len(members) < 2:
        return
    found = [(n, -number, letter, ends_run) for _, _, letter, ends_run, number, n in members]
    found.sort(reverse=True)
    for n, order, letter, ends_run in found:
        near = [m for m in found if m[1] != order and (letter >= 0 or m[3]) and (m[2] >= 0 or ends_run)]
        if near:
            yield -order, len(near), {"n": near[0][0], "order": near[0][1]}


def last_forms(forms: DataFrame) -> DataFrame:
    """(number, root) of the words in ``forms`` (number, form), following forms to the last one.

    Each step follows twice as many forms as the one before. Forms grow in frequency, so
    there are no circles.
    """
    reached = forms.select("number", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("number").alias("root"), F.col("root").alias("next"))
        jumped = reached.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if jumped.where("next IS NOT NULL").isEmpty():
            return jumped.drop("next")
        reached = jumped.drop("next")


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The frequent words of ``docs`` (text) and the form that each is a variant of.

    Returns one row for each word: ``form`` is the most frequent near word (of equally
    frequent ones the first in code-point order) if it is at least ``ratio`` times as
    frequent, else NULL; ``root`` is the last form that forms lead to, or the word itself;
    ``n``, ``n_near`` and ``form_n`` count its occurrences, its near words and the form's
    occurrences. NULL and empty texts have no words, repeated rows count each, and an empty
    table gives no words. A word may be of any length.
    """
    placed, number, _ = sorted_rows(count_words(docs, min_letters, min_count), "word")
    words = placed.select(number.alias("number"), "word", "n").checkpoint()
    pairs = map_rows(words, lambda: node_pairs, ENTRIES)
    near = (
        map_groups(pairs, ["before", "after"], near_members, NEAR)
        .groupBy("number")
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
        .join(words, "number", "right")
        .withColumn("form", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.order")))
        .select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", F.when(F.col("form").isNotNull(), F.col("best.n")).alias("form_n"))
        .checkpoint()
    )
    variants = near.where("form IS NOT NULL")
    roots = last_forms(variants)
    form = words.select(F.col("number").alias("form"), F.col("word").alias("form_word"))
    root = words.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    named = variants.join(roots, "number").join(form, "form").join(root, "root")
    columns = ["word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n"]
    alone = near.where("form IS NULL").select("word", F.lit(None).cast("string"), F.col("word"), "n", "n_near", "form_n")
    return named.select(*columns).unionAll(alone)
