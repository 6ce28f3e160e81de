"""Secret scans: credentials named by a keyword, and strings too random to be words.

Patterns find passwords and keys that are assigned to a telling name, access key ids
and long hexadecimal runs. Other secrets have no fixed form, but a subword vocabulary
gives them away: it covers ordinary words, paths and names with few, long tokens,
while a random string falls apart into tokens of one or two characters. Digests and
identifiers are random too but no secrets, so they are excluded first. In names that
join words and numbers by separators, only the words are judged.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from salescope.llm.batches import map_rows
from salescope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# A string with a digit and a letter; words and numbers alone are never candidates.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
MAX_CHARS_PER_TOKEN = 2.0
# Digests (MD5, SHA-1, SHA-2) and UUIDs.
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|(sha(1|224|256|384|512)|md5)[-_=][A-Za-z0-9+/=]+"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
# Names whose separators part words from numbers, such as dated files. Separators and numbers
# cost many tokens, so only the words tell such a name from a random string.
NAME = re.compile(r"[-_/=+]*+(([A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++)([-_/=+]++|$))+")

SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"


def load_vocabulary(folder: str, name: str = VOCABULARY) -> tiktoken.Encoding:
    """The subword vocabulary stored as ranks in the file ``name`` of ``folder``."""
    with open(os.path.join(folder, name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def named_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and hexadecimal runs."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_strings(text: str, encode: Callable, limit: float = MAX_CHARS_PER_TOKEN) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of strings with few characters per token."""
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if word.isalpha() or not re.search("[0-9]", word) or not re.search("[A-Za-z]", word) or KNOWN.fullmatch(word):
            continue
        parts = re.findall("[A-Za-z]+", word) if NAME.fullmatch(word) else [word]
        if sum(map(len, parts)) < limit * sum(len(encode(part)) for part in parts):
            yield m.start(), 3, m.end()


def scan(folder: str, limit: float = MAX_CHARS_PER_TOKEN) -> Callable:
    """A function of (doc_id, text) that yields the row of secrets found in the text."""
    encode = load_vocabulary(folder).encode_ordinary

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))

    def rows(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        text = text or ""
        named = named_secrets(text)
        more = [s for s in random_strings(text, encode, limit) if not any(a <= s[0] and s[2] <= b for a, _, b in named)]
        counts = [sum(kind == k for _, kind, _ in named) for k in range(3)]
        digest = hashlib.sha256(written(named).encode()).hexdigest()
        yield doc_id, *counts, digest, written(named + more), len(more)

    return rows


def scan_documents(docs: DataFrame, vocabulary: str | None = None, limit: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text), as character offsets.

    ``vocabulary`` is the folder with the rank file, the environment's TOKENIZER_DIR by
    default. A NULL text is read as empty and gives a row without spans; repeated rows
    are scanned one by one and other columns are ignored. A random string inside a
    named secret is not reported twice.
    """
    folder = vocabulary or os.environ["TOKENIZER_DIR"]
    return map_rows(docs.select("doc_id", "text"), lambda: scan(folder, limit), SCHEMA)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_documents(read_table(spark, tables, "documents"))
