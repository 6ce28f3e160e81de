"""Byte-level BPE: turn texts into token ids and back, by halves.

A text is cut in halves until the parts are short, and each part is encoded by itself.
A cut may run through a word, so neighbours are joined by encoding a window around the cut
anew. It grows on both sides until it ends where a space or a line break follows another
character. The split pattern never reaches across such a place, whatever surrounds it, so
the tokens outside the window are those of the whole text. Joining is associative: any way
of cutting a text gives the same ids. Decoding puts the bytes of the parts side by side.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from salescope.llm.batches import map_rows
from salescope.llm.secret_scan import load_vocabulary
from salescope.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Characters of a text, or tokens, that are not cut any further.
LEAF = 512
# Characters on each side of a cut that the first window holds.
WINDOW = 16
# A place that no token crosses: after a character that is no white space, before a space or line break.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


class TreeCodec:
    """Encodes and decodes whole texts with the merges of a vocabulary."""

    def __init__(self, vocabulary: tiktoken.Encoding, leaf: int = LEAF, window: int = WINDOW):
        self.vocabulary, self.leaf, self.window = vocabulary, leaf, window

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens in it are ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.vocabulary.encode_ordinary(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of text[start:end] from those before and after ``cut``."""
        ids_of, width = self.vocabulary.encode_ordinary, self.window
        while (first := BOUNDARY.search(text, max(start, cut - width), cut)) is None and cut - width > start:
            width *= 2
        a = first.start() if first else start
        width = self.window
        while (last := BOUNDARY.search(text, cut, min(end, cut + width))) is None and cut + width < end:
            width *= 2
        b = last.start() if last else end
        # Both ends of the window part tokens, so what it covers of each side can be counted.
        kept = len(left) - len(ids_of(text[a:cut]))
        return left[:kept] + ids_of(text[a:b]) + right[len(ids_of(text[cut:b])) :]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes that the tokens stand for."""
        if len(ids) <= self.leaf:
            return self.vocabulary.decode_bytes(ids)
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


def codec(vocabulary: str | None = None) -> TreeCodec:
    """The codec for a folder of vocabulary files, the environment's TOKENIZER_DIR by default."""
    return TreeCodec(load_vocabulary(vocabulary or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each row's doc_id and token ``ids``, for ``docs`` (doc_id, text).

    NULL and empty texts have no tokens. Repeated rows are encoded one by one, other
    columns are ignored, and an empty table gives an empty one. A text is held whole by one
    task, with about ten bytes of memory for each of its characters.
    """

    def make():
        encode = codec(vocabulary).encode

        def rows(doc_id: int | None, text: str | None) -> Iterator[tuple]:
            yield doc_id, np.array(encode(text or ""), np.int32)

        return rows

    return map_rows(docs.select("doc_id", "text"), make, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each row's doc_id and the ``text`` of its ``ids``; NULL ids give an empty text."""

    def make():
        decode = codec(vocabulary).decode

        def rows(doc_id: int | None, ids: list[int] | None) -> Iterator[tuple]:
            yield doc_id, decode(ids or []).decode(errors="replace")

        return rows

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id bigint, text string")


def round_trips(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of each row, a digest of their ids, and one of the text decoded from them.

    A text was encoded without loss if the last digest is that of the text itself. Ids are
    decoded where they are made, so no ids leave a task.
    """

    def make():
        tree = codec(vocabulary)

        def rows(doc_id: int | None, text: str | None) -> Iterator[tuple]:
            ids = tree.encode(text or "")
            written = ",".join(map(str, ids)).encode()
            yield doc_id, len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(tree.decode(ids)).hexdigest()

        return rows

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select("doc_id", "text"), make, schema)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trips(read_table(spark, tables, "documents"))
