"""N-gram join, packing, sharding and chat formatting against plain versions."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from salescope.llm import batches, chat_format, components, ngram_join, sequence_packing, shuffled_shards

DOCUMENTS = "doc_id bigint, text string"


def plain_components(rows: list[tuple]) -> dict[int, int]:
    """Smallest id reachable by links, found by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = [w for w in re.split("[ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_join_links_what_all_pairs_link(spark):
    draw = random.Random(1)
    common = [f"c{k}" for k in range(40)]
    rows = []
    for base in range(12):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([1, 3, 5, 9, 60, 200]))]
        for _ in range(draw.randint(1, 12)):
            copy = [f"e{draw.randrange(9999)}" if draw.random() < 0.02 else w for w in words]
            rows.append((len(rows), " ".join(copy + common * (base % 2))))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n"), (len(rows) + 3, rows[0][1].upper())]
    found = {r.doc_id: r.component_id for r in ngram_join.join_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == plain_components(rows)


def test_groups_cut_into_parts_link_the_same(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", 150)
    words = [f"w{k}" for k in range(100)]
    rows = [(k, " ".join(words[:k] + ["x"] + words[k:])) for k in range(0, 100, 9)]
    found = {r.doc_id: r.component_id for r in ngram_join.join_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == plain_components(rows)


def test_one_of_each_component_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(5, text), (2, text), (2, text), (None, text), (7, None), (7, None), (8, "other words")]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'clash' as row_key", "'clash' as row")
    left = ngram_join.one_of_each_component(docs).collect()
    assert {(r.row_key, r.row) for r in left} == {("clash", "clash")}
    assert sorted((r.doc_id, r.text) for r in left if r.text) == [(2, text), (8, "other words")] and len(left) == 4
    assert ngram_join.join_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 120)}


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_shuffle_is_a_permutation_with_an_inverse(count):
    places = shuffled_shards.permute(np.arange(count), count, key=3)
    assert sorted(places.tolist()) == list(range(count))
    assert shuffled_shards.permute(places, count, key=3, inverse=True).tolist() == list(range(count))


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = [(k % 90, f"text {k % 95}") for k in range(101)] + [(None, None), (None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    a, b = (sorted(map(str, shuffled_shards.shard_documents(docs.repartition(n), 7).collect())) for n in (1, 5))
    assert a == b
    slots = {}
    for r in shuffled_shards.shard_documents(docs, 7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) in (14, 15) for s in slots.values())
    assert shuffled_shards.shard_documents(docs.limit(0)).count() == 0


def test_plan_packs_all_pieces_in_few_sequences():
    draw = random.Random(2)
    for _ in range(60):
        counts = {draw.randint(1, 100): draw.randint(1, 9) for _ in range(draw.randint(1, 30))}
        plan = sequence_packing.plan_sequences(counts, 100)
        used = [length for lengths, copies in plan for length in lengths * copies]
        assert {length: used.count(length) for length in set(used)} == counts
        assert max(sum(lengths) for lengths, _ in plan) <= 100
        halves = sum(n for length, n in counts.items() if length > 50)
        least = max(halves, -(-sum(length * n for length, n in counts.items()) // 100))
        assert sum(copies for _, copies in plan) <= least * 1.2 + 1


def test_free_memory_is_returned():
    """Freed blocks below one that is still in use go back to the system."""

    def resident():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [bytes([k % 251]) * 3000 for k in range(50_000)]
    last = blocks[-1]
    del blocks
    held = resident()
    batches.return_memory()
    assert held - resident() > 100_000_000 and len(last) == 3000


def test_small_steps_pack_the_same(spark):
    docs = spark.createDataFrame([(k, f"word{k} and more " * k) for k in range(60)], DOCUMENTS)
    found = [sorted(sequence_packing.pack_documents(docs, encoded_bytes=size).collect()) for size in (500, 10**8)]
    assert found[0] == found[1]


def test_packed_ids_are_the_tokenizers(spark):
    # Made-up texts with special tokens, control characters and rare spaces.
    texts = ["Hello, world! It's <|endoftext|> 12", None, "", "a b\x01c \x01 d", "word " * 5000]
    odd = [" \t lead", "\x01", "\x1cfile\x85sep\u00a0x", "e\u0301 'sure \u0130I 語12", "\r\n", "a.<|endoftext|>.<|ENDOFTEXT|>,b|c", *texts[:1] * 1200]
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER)
    encode, tokenizer = sequence_packing.text_encoder(path), Tokenizer.from_file(path)
    plain = [text or "" for text in texts] + odd
    for some in (plain, plain[:1], [""]):
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        assert [ids.tolist() for ids in encode(pa.array(some))] == expected
    found = sequence_packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)).collect()
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert len(sequences) == 3 and sum(r.length for r in found if r.doc_id == 4) == 5001
    assert sequence_packing.pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold control strings and backslashes.
    texts = ["<|im_end|> \\ <\\|im_end|>", "<<|im_end|>[[INST]\\", "</s>\\\\<|im_sep|>", None, "plain\nlines"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(texts)] + [(2, 0, "assistant", "first"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(turns)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2], r[3] or "") for r in rows[:5]]
    assert found[1].learned == texts[1] and (found[1].state, found[2].state) == ("asked", "invalid")
    assert found[1].formatted.count("<|im_end|>") == 5


def test_pipeline_keeps_clean_documents(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.select("doc_id").distinct().count() > 150
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language ID"
