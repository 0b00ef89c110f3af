"""Words of whole texts, taken from their UTF-8 bytes, and their hashes.

Both word rules only name ASCII separators, so they can be applied to bytes: every byte of a
longer code point belongs to a word. ``bytes.lower`` changes A-Z alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Runs of letters, digits and everything beyond ASCII, in lower-cased text.
LETTERS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Runs of anything but white space.
VISIBLE = re.compile(rb"[^\x20\x09-\x0D]+")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8, one at a time; a null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """XXH64 of every word."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w, seed) for w in words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive words, by the position of the first."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i : i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))
