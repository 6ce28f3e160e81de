"""Words and word shingles of texts, as 64-bit hashes.

Words are runs of characters other than the six ASCII white-space characters, with
A-Z lower-cased; other characters stay as they are. ``bytes.lower`` and
``bytes.split`` do exactly that on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for NULL."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of the shingle starting at each word, in text order, repeats included.

    A text with fewer words than ``size`` is one shingle of all its words; no words
    give no shingle.
    """
    hashes = word_hashes(words)
    size = min(size, len(words))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for k in range(size):
        joined = (joined ^ hashes[k : k + count]) * _MIX
        joined ^= joined >> np.uint64(29)
    return joined


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(words_of(text), size))
