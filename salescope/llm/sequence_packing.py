"""Best-fit packing: fill token sequences of a fixed length with whole documents.

Documents longer than a sequence are cut into full pieces and a rest. How pieces
combine depends on their lengths only, so the plan is made from the count of pieces of
each length, at most one number for each length, however many documents there are.

Martello and Toth's reduction first fixes sequences that no other choice can beat: a
piece that nothing fits beside, two pieces that fill a sequence exactly, and a piece
with its largest partner where no two pieces would use the room better. The remaining
lengths go best-fit, longest first. Each planned sequence then takes the next pieces of
its lengths, numbered by length over the whole table.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from salescope.llm.batches import return_memory
from salescope.llm.numbering import sorted_rows
from salescope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
# Text that is encoded at a time, and how many of its different words go to the tokenizer at once.
ENCODED_BYTES = 24_000_000
WORDS_AT_ONCE = 5000
# Texts whose ids are put together at a time.
TEXTS_AT_ONCE = 200
# Control character that keeps words apart while they are encoded together.
BETWEEN = "\x01"

# The tokenizer parts letters and digits from punctuation after them, so a space between them
# changes nothing but lets words count as equal whatever follows them. Its special tokens hold
# a bar after letters and stay whole.
PUNCTUATED = r"([A-Za-z0-9])([!-/:-@\[-`{}~])"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Lengths in one sequence, and the number of sequences filled alike.
Pattern = tuple[tuple[int, ...], int]


def text_encoder(path: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that yields the token ids of each of many texts.

    The tokenizer never joins characters across white space, so the different words of all
    texts are encoded once, and each text puts the ids of its words together. Nothing is
    kept from one call to the next.
    """
    tokenizer = Tokenizer.from_file(path)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    (between,) = ids_of(BETWEEN)

    def ids_of_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        joined = f" {BETWEEN} ".join(words)
        if joined.count(BETWEEN) >= len(words):
            # Some word holds the control character itself.
            found = [ids_of(word) for word in words]
            return np.concatenate(found), np.array([len(ids) for ids in found])
        ids = ids_of(joined)
        ends = np.append(np.flatnonzero(ids == between), len(ids))
        return ids[ids != between], np.diff(ends, prepend=-1) - 1

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, PUNCTUATED, r"\1 \2"))
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        different, word = coded.dictionary, coded.indices.to_numpy()
        # The words' characters are no longer needed, only which word stands where.
        del split, coded
        table, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for start in range(0, len(different), WORDS_AT_ONCE):
            found, counts = ids_of_words(different.slice(start, WORDS_AT_ONCE).to_pylist())
            table.append(found)
            sizes.append(counts)
        ids, size = np.concatenate(table), np.concatenate(sizes)
        first = np.cumsum(size) - size
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            ends = bounds[start : start + TEXTS_AT_ONCE + 1]
            here = word[ends[0] : ends[-1]]
            end = np.concatenate([[0], np.cumsum(size[here])])
            joined = ids[np.repeat(first[here] - end[:-1], size[here]) + np.arange(end[-1])]
            yield from np.split(joined, end[ends[1:-1] - ends[0]])

    return encode


def cut(
    path: str, size: int, encoded_bytes: int = ENCODED_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that replaces batches of (doc_id, text) by the pieces of their documents."""
    schema = to_arrow_schema(StructType.fromDDL(PIECES))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        data = ids.astype("<u4").tobytes() + end
        for piece, at in enumerate(range(0, len(data), 4 * size)):
            part = data[at : at + 4 * size]
            yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for batch in batches:
            texts = batch.column(1)
            texts = texts.fill_null("") if texts.null_count else texts
            share = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // encoded_bytes
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(share)) + 1):
                doc_ids = batch.column(0).slice(part[0], len(part)).to_pylist()
                found = encode(texts.slice(part[0], len(part)))
                columns = zip(*(row for doc_id, ids in zip(doc_ids, found) for row in pieces(doc_id, ids)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                pa.default_memory_pool().release_unused()
        del encode
        return_memory()

    return run


def fix_dominant(counts: dict[int, int], size: int) -> list[Pattern]:
    """Take the sequences out of ``counts`` that no alternative can beat."""
    fixed: list[Pattern] = []

    def take(lengths: tuple[int, ...], copies: int) -> None:
        fixed.append((lengths, copies))
        for length in lengths:
            counts[length] -= copies
            if not counts[length]:
                del counts[length]

    for length in sorted(counts, reverse=True):
        rest = size - length
        if rest in counts and length in counts:
            copies = counts[length] // 2 if rest == length else min(counts[length], counts[rest])
            if copies:
                take((length, rest), copies)
    for length in sorted(counts, reverse=True):
        while length in counts and 2 * length > size:
            room = size - length
            small = sorted(x for x in counts if x <= room)
            if not small:
                take((length,), counts[length])
                continue
            fewest = [x for x in small[:3] for _ in range(min(3, counts[x]))][:3]
            if len(fewest) == 3 and sum(fewest) <= room:
                break
            pairs = (
                a + small[k]
                for a in small
                if (k := bisect_left(small, room - a + 1) - 1) >= 0 and (small[k] != a or counts[a] > 1)
            )
            if max(pairs, default=0) > small[-1]:
                break
            take((length, small[-1]), min(counts[length], counts[small[-1]]))
    return fixed


def best_fit(counts: dict[int, int], size: int) -> list[Pattern]:
    """Put each length, longest first, where it leaves the least room."""
    open_: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put_back(room: int, pattern: Pattern) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(pattern)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, copies = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                    rooms.pop(at)
            else:
                room, lengths, copies = size, (), left
            each = min(room // length, left)
            used = min(copies, left // each)
            left -= used * each
            put_back(room - each * length, (lengths + (length,) * each, used))
            if copies > used and lengths:
                put_back(room, (lengths, copies - used))
    return [pattern for patterns in open_.values() for pattern in patterns]


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Sequences that hold ``counts[length]`` pieces of each length."""
    rest = dict(counts)
    return fix_dominant(rest, size) + best_fit(rest, size)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, encoded_bytes: int = ENCODED_BYTES
) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text), with its place.

    ``tokenizer`` is the tokenizer's file, by default the one in the environment's
    TOKENIZER_DIR. A NULL or empty text is a document of the end token alone. Repeated
    rows are packed one by one; an empty table gives no sequences. A task encodes about
    ``encoded_bytes`` of text at a time: less takes less memory and more time.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = docs.select("doc_id", "text").mapInArrow(cut(path, size, encoded_bytes), PIECES).checkpoint()
    placed, number, _ = sorted_rows(pieces, "length", "doc_id", "piece", "ids_crc32")
    counts = dict(placed.groupBy("length").count().collect())

    first = dict(zip(sorted(counts), np.cumsum([0] + [counts[x] for x in sorted(counts)])))
    ranges, sequences = [], 0
    for lengths, copies in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            ranges.append((first[length], sequences, offset))
            first[length] += copies
            offset += length
        sequences += copies
    start, sequence, offset = np.array(sorted(ranges), np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(start, numbers, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + numbers - start[at], "offset": offset[at]})

    return placed.withColumn("place", place(number)).select(*placed.columns, "place.*")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))
