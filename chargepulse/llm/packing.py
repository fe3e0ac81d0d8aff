"""Packing tokenised documents into training sequences of one length.

Documents are tokenised with byte-pair ranks and end with a separator id.  Longer
ones are cut into parts, without loss.  Parts are placed by best-fit-decreasing:
the longest first, each into the open sequence with the least room that still
holds it, which a segment tree over the amounts of room finds.

Every task packs the documents it has read in windows of bounded size.  Nothing is
shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE = 500_000
WINDOW_TOKENS = 4 << 20


class TokenEncoder(dict):
    """Token ids of texts, by the lines ``base64 rank`` of a vocabulary file.

    Words after a single blank are tokens of their own, so their ids are kept.
    The first free id ends a document.
    """

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = max(table.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    def _ids(self, text: str) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", self.library.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        out = self[word] = self._ids(" " + word)
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text and the end id; a null text has the end id only."""
        if not text:
            data = b""
        elif "  " in text:
            data = self._ids(text)
        else:
            if len(self) > CACHE:
                self.clear()
            first, *rest = text.split(" ")
            data = self._ids(first) + b"".join(map(self.__getitem__, rest))
        return np.append(np.frombuffer(data, self.kind), self.kind.type(self.end))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TokenEncoder:
    """One encoder for all tasks of a Python process."""
    return TokenEncoder(ranks)


def best_fit_decreasing(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Items of each sequence; no sum of ``lengths`` in a sequence exceeds ``room``."""
    size = 1 << room.bit_length()
    free = [0] * (2 * size)  # open sequences below each node; leaf size + r stands for r free places
    open_at: list[list[int]] = [[] for _ in range(room + 1)]
    out: list[list[int]] = []

    def add(left: int, by: int) -> None:
        node = size + left
        while node:
            free[node] += by
            node >>= 1

    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        node = size + n
        while node and not free[node]:
            while node & 1:
                node >>= 1
            node += node > 0
        if node:
            while node < size:
                node = 2 * node + (not free[2 * node])
            left = node - size
            target = open_at[left].pop()
            add(left, -1)
        else:
            left, target = room, len(out)
            out.append([])
        out[target].append(item)
        if left > n:
            open_at[left - n].append(target)
            add(left - n, 1)
    return out


def packed_sequences(docs: DataFrame, ranks: bytes, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per training sequence of ``length`` ids.

    ``ids`` and ``positions`` are little-endian unsigned integers (16 bits if the
    vocabulary and the length allow it, else 32): joined over rows they form
    matrices of ``length`` columns.  Unused places at the end hold the end id.
    ``ends`` holds the cumulative segment lengths from 0 on, and positions restart
    at 0 in each segment.  ``doc_ids`` and ``parts`` tell each segment's document and
    which part of it this is, from 0.  A null or empty text is a segment of the end
    id alone.
    """

    def pack(kept: list, kind: np.dtype) -> pa.RecordBatch:
        places = np.arange(length, dtype=kind)
        rows = []
        for items in best_fit_decreasing(np.array([len(k[2]) for k in kept]), length):
            segments = [kept[i] for i in items]
            ends = np.cumsum([0, *(len(s[2]) for s in segments)])
            ids = np.full(length, kept[0][3], kind)
            ids[: ends[-1]] = np.concatenate([s[2] for s in segments])
            positions = np.concatenate([*(places[: len(s[2])] for s in segments), places[: length - ends[-1]]])
            rows.append(([s[0] for s in segments], [s[1] for s in segments], ends.tolist(), ids.tobytes(), positions.tobytes()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches):
        encoder = _encoder(ranks)
        kind = np.dtype("<u2") if encoder.kind.itemsize == 2 and length <= 1 << 16 else np.dtype("<u4")
        kept, tokens = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py())
                for part, at in enumerate(range(0, len(ids), length)):
                    kept.append((key, part, ids[at : at + length], encoder.end))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield pack(kept, kind)
                    kept, tokens = [], 0
        if kept:
            yield pack(kept, kind)

    id_type = docs.schema[id_col].dataType
    names = ["doc_ids", "parts", "ends", "ids", "positions"]
    key_type = pa.string() if id_type.simpleString() == "string" else pa.int64()
    types = (pa.list_(key_type), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    kind = "string" if key_type == pa.string() else "long"
    plan = docs.withColumn(id_col, docs[id_col].cast(kind)).select(id_col, text_col)
    return plan.mapInArrow(run, f"doc_ids array<{kind}>, parts array<int>, ends array<int>, ids binary, positions binary")
