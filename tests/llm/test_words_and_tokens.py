"""Periodic runs, spelling variants and byte-level BPE against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from salescope.llm import byte_pairs, periodic_runs, spelling_variants
from salescope.llm.secret_scan import load_vocabulary
from salescope.sources.tables import read_table

DOCUMENTS = "doc_id bigint, text string"


def odd_documents(spark, text: str):
    """NULL, empty, blank, repeated and very long texts, a NULL id, and a clashing column."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, text), (4, text), (None, text), (5, "x" * 200_000), (6, "ab " * 60_000)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("n", F.lit("clash")).withColumn("runs", F.lit("clash"))


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, found by comparing the words at each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(
                words[start : start + length - p] == words[start + p : start + length] for p in range(1, period)
            )
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_match_a_plain_search(spark):
    draw, texts = random.Random(1), []
    for k in range(600):
        words = []
        while len(words) < draw.choice([0, 5, 20, 90]):
            part = [draw.choice("abc"[: 1 + k % 3]) for _ in range(draw.randint(1, 12))]
            times = draw.randint(1, 9)
            words += (part * times)[: len(part) * times - draw.randrange(len(part))]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    for batch_words in (50, 100_000):
        for r in periodic_runs.periodic_runs(docs, batch_words).collect():
            words = texts[r.doc_id].split()
            runs = plain_runs(words)
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert [tuple(run) for run in r.runs] == runs
            assert r.collapsed.split() == [w for k, w in enumerate(words) if k not in dropped]
            if runs:
                assert tuple(r.strongest) == max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]))


def test_runs_of_odd_texts(spark):
    docs = odd_documents(spark, "so we go so we go so we go so we go home")
    found = [r.asDict() for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()]
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == 8 and by_id[None] | {"doc_id": 4} == by_id[4]
    assert [by_id[4][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 12, 3, 4000]
    assert by_id[4]["runs_sha256"] == hashlib.sha256(b"0,12,3\n").hexdigest()
    assert by_id[4]["collapsed_sha256"] == hashlib.sha256(b"so we go home").hexdigest()
    assert (by_id[6]["length"], by_id[6]["period"]) == (60_000, 1)
    for doc_id in (1, 2, 3):
        assert by_id[doc_id]["n_runs"] == 0 and by_id[doc_id]["start"] is None
        assert by_id[doc_id]["runs_sha256"] == by_id[doc_id]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_order_statistics_of_ranges():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 64, 100):
        values = draw.permutation(size)
        tree = periodic_runs.WaveletTree(values)
        first = draw.integers(0, size, 50)
        last = first + 1 + draw.integers(0, size - first)
        place = draw.integers(0, last - first)
        ranges = [np.sort(values[a:b]) for a, b in zip(first, last)]
        assert tree.smallest(first, last, place).tolist() == [r[k] for r, k in zip(ranges, place)]
        assert tree.smaller(first, last, place).tolist() == [(r < k).sum() for r, k in zip(ranges, place)]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(texts: list[str | None]) -> list[tuple]:
    """The rows of ``spelling_variants``, found by comparing all words."""
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_variants_match_a_comparison_of_all_words(spark):
    draw, texts = random.Random(7), [None, "", "÷÷÷÷÷ ×× 12 ÷÷÷÷÷ ÷÷÷÷÷", "ÄÖÜäöü ÄÖÜäöü ÄÖÜäöü äÖÜäöü"]
    for _ in range(300):
        word = "".join(draw.choice("aabéZ") for _ in range(draw.randint(4, 7)))
        texts.append(" ".join([word] * int(2 ** (7 * draw.random()))))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    found = sorted(tuple(r) for r in spelling_variants.spelling_variants(docs).collect())
    assert found == plain_variants(texts)
    assert max(n_near for *_, n_near, _ in found) > 5 and any(form and form != root for _, form, root, *_ in found)


def test_variants_of_odd_texts(spark):
    docs = odd_documents(spark, "colour colour colour color")
    long = spark.createDataFrame([("y" * 3000 + end,) for end in ("a", "b", "a", "b", "a", "b")], "text string")
    found = {r.word: r for r in spelling_variants.spelling_variants(docs.select("text").unionAll(long)).collect()}
    assert {w[:6]: (r.n, r.n_near, r.form) for w, r in found.items() if len(w) < 9} == {
        "colour": (9, 1, None), "color": (3, 1, "colour")
    }
    assert found["y" * 3000 + "a"].n_near == 1
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_any_way_of_cutting_gives_the_vocabularys_ids():
    plain, draw = load_vocabulary(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY), random.Random(2)
    parts = ["they're", "'", "'s", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x1f", "éa", "Привет", "語", "😀", "12", "!?", "x" * 9, "<|endoftext|>"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        tree = byte_pairs.TreeCodec(plain, leaf=draw.choice([1, 3, 8]), window=draw.choice([1, 4]))
        ids = tree.encode(text)
        assert ids == plain.encode_ordinary(text) and tree.decode(ids) == text.encode()


def test_tokens_of_whole_documents(spark):
    plain = load_vocabulary(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    docs = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    docs = docs.unionAll(odd_documents(spark, "it's fine").select("doc_id", "text"))
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    encoded = byte_pairs.encode_documents(docs)
    assert {(r.doc_id, r.text or None) for r in byte_pairs.decode_documents(encoded).collect()} == {(d, t or None) for d, t in texts}

    def row(doc_id, text):
        ids = plain.encode_ordinary(text or "")
        digests = (hashlib.sha256(data).hexdigest() for data in (",".join(map(str, ids)).encode(), (text or "").encode()))
        return doc_id, len(ids), *digests

    assert {tuple(r) for r in byte_pairs.round_trips(docs).collect()} == {row(*t) for t in texts}
    assert byte_pairs.round_trips(docs.limit(0)).count() == 0
