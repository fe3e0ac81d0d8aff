"""Words of many documents at once, as 64-bit hashes.

Documents come as Arrow columns.  Runs of documents of about a megabyte are
hashed together with numpy, so the cost per document is small and memory stays
bounded by the longest document.  A word is a run of bytes outside the ASCII
white space (blank, tab, line breaks); null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that all bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_BREAK = np.arange(256) == 10
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)], dtype=np.uint64)
                for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up, self.down


_POWERS = _Powers()


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive runs of whole documents; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK_BYTES, side="right")) - 1)
        yield data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def hashed_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, first): document ``d`` has the words ``first[d]:first[d + 1]``.

    ``apart`` tells which bytes stand between words; with ``IS_BREAK`` the
    "words" are the lines that are not empty.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _POWERS.of(n)
    space = np.r_[True, apart[data], True]
    limit = np.zeros(n + 1, bool)
    limit[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | limit[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | limit[1:]))
    total = np.cumsum(codes[data] * up[:n], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends] - before) * down[starts]), np.searchsorted(starts, offsets)


def word_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (runs across documents too)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values[first[d]:first[d + 1]]`` for every document ``d``."""
    total = np.r_[values.dtype.type(0) if values.dtype != bool else 0, np.cumsum(values)]
    return total[first[1:]] - total[first[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """The document of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(found more than once, found earlier) for every key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often | later, later
