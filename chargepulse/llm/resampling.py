"""Drawing the documents of a corpus that are most like a target text.

Features are runs of words.  They fall into a fixed number of buckets, and a bucket gains
what its share in the target text exceeds its share in the corpus, on a log scale.  A
document's weight is the mean gain of its features.  Adding Gumbel noise to the weights
and taking the highest sums draws documents in proportion to their likeness.

Features are interned in batches of documents: an open-addressed table holds each
different one once, so that only these are put into buckets, however often they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.llm.ordering import numbered
from chargepulse.llm.words import text_chunks
from chargepulse.session import materialize

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

#: The five multipliers of xxHash64.
PRIMES = np.array(
    [11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261], np.uint64
)
SHORT = 32


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _whole(data: np.ndarray, kind: str) -> np.ndarray:
    """The number that starts at each byte."""
    size = np.dtype(kind).itemsize
    return np.ndarray(len(data) - size + 1, kind, data, strides=(1,))


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """xxHash64 (seed 0) of many pieces of ``data``, which ends with 8 spare bytes."""
    p1, p2, p3, p4, p5 = PRIMES
    h = lengths.astype(np.uint64) + p5
    long = np.flatnonzero(lengths >= SHORT)
    at, left = starts.copy(), np.where(lengths < SHORT, lengths, 0)
    while len(i := np.flatnonzero(left >= 8)):
        h[i] = _rotated(h[i] ^ (_rotated(_whole(data, "<u8")[at[i]] * p2, 31) * p1), 27) * p1 + p4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    h[i] = _rotated(h[i] ^ (_whole(data, "<u4")[at[i]].astype(np.uint64) * p1), 23) * p2 + p3
    at[i] += 4
    left[i] -= 4
    while len(i := np.flatnonzero(left)):
        h[i] = _rotated(h[i] ^ (data[at[i]].astype(np.uint64) * p5), 11) * p1
        at[i] += 1
        left[i] -= 1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    h[long] = [xxhash.xxh64_intdigest(data[a : a + n]) for a, n in zip(starts[long].tolist(), lengths[long].tolist(), strict=True)]
    return h


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the pieces of ``n`` bytes at ``a`` and ``b`` are equal."""
    same = np.ones(len(a), bool)
    i = np.flatnonzero((a != b) & (n < SHORT))
    for done in range(0, SHORT, 8):
        i = i[n[i] > done]
        beyond = (np.maximum(0, 8 - (n[i] - done)) * 8).astype(np.uint64)
        words = _whole(data, "<u8")
        same[i] &= (words[a[i] + done] ^ words[b[i] + done]) << beyond == 0
    for i in np.flatnonzero((a != b) & (n >= SHORT)).tolist():
        same[i] = np.array_equal(data[a[i] : a[i] + n[i]], data[b[i] : b[i] + n[i]])
    return same


def interned(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot of each piece, piece that owns each slot or -1): equal pieces have one slot.

    The table is open-addressed with room for twice as many entries.  A piece whose slot
    is taken by another hash or other bytes moves on to the next one.
    """
    keys = xxhash64(data, starts, lengths)
    owner = np.full(1 << (2 * len(keys)).bit_length(), -1)
    slot = (keys & np.uint64(len(owner) - 1)).astype(np.int64)
    todo = np.arange(len(keys))
    while len(todo):
        here = slot[todo]
        free = owner[here] < 0
        owner[here[free]] = todo[free]
        first = owner[here]
        same = (keys[first] == keys[todo]) & (lengths[first] == lengths[todo])
        same[same] = _same_bytes(data, starts[first[same]], starts[todo[same]], lengths[todo[same]])
        todo = todo[~same]
        slot[todo] = (slot[todo] + 1) % len(owner)
    return slot, owner


@dataclass(frozen=True)
class Features:
    """Runs of up to ``most`` words, in ``buckets`` buckets by the CRC-32 of their text.

    Words are runs of a-z, digits and characters beyond ASCII, after A-Z became a-z.
    """

    most: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of documents (their number, each one's words, document and slot of each feature, bucket of each slot)."""
        for data, offsets in text_chunks(texts):
            data = LOWER[data]
            word = np.r_[False, IS_WORD[data], False]
            limit = np.zeros(len(data) + 1, bool)
            limit[offsets] = True
            starts = np.flatnonzero(word[1:-1] & (~word[:-2] | limit[:-1]))
            lengths = np.flatnonzero(word[1:-1] & (~word[2:] | limit[1:])) + 1 - starts
            n_words = np.diff(np.searchsorted(starts, offsets))
            of_word = np.repeat(np.arange(len(offsets) - 1), n_words)
            # The words again, with one blank after each, so that a run of words is one piece.
            text = np.full(lengths.sum() + len(lengths) + 8, 32, np.uint8)
            text[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[word[1:-1]]
            ends = np.cumsum(lengths + 1) - 1
            begins = ends - lengths
            runs = [np.flatnonzero(of_word[: len(of_word) - k] == of_word[k:]) for k in range(min(self.most, len(of_word)))]
            first = np.concatenate([np.zeros(0, np.int64), *runs])
            last = np.concatenate([np.zeros(0, np.int64), *(r + k for k, r in enumerate(runs))])
            slot, owner = interned(text, begins[first], ends[last] - begins[first])
            used = np.flatnonzero(owner >= 0)
            held = owner[used]
            raw = text.tobytes()
            bucket = np.zeros(len(owner), np.int64)
            bucket[used] = [crc32(raw[a:b]) % self.buckets for a, b in zip(begins[first[held]].tolist(), ends[last[held]].tolist(), strict=True)]
            yield len(offsets) - 1, n_words, of_word[first], slot, bucket

    def counts(self, texts: DataFrame) -> np.ndarray:
        """How many features of all ``texts`` fall into each bucket."""

        def run(batches):
            total = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for _, _, _, slot, bucket in self.of(batch.column(0)):
                    total += np.bincount(bucket, np.bincount(slot, minlength=len(bucket)), self.buckets).astype(np.int64)
            found = np.flatnonzero(total)
            yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

        rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(self.buckets, np.int64)
        out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
        return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the corpus, in thousandths, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in pairs])


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features = Features(),
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` has one column of texts.  ``percent`` of the documents with ``least_words`` words
    or more are drawn: those with the highest scores, ties going to the smaller id.  They are
    ranked from 1; ``rank`` is null for the others.  ``score`` is the weight plus noise that
    depends on ``seed`` and the id alone.

    Null and empty texts have no features and weight 0.  Rows without id have no score and are
    never drawn, but their texts count.  Rows that repeat an id are judged each.  Other columns
    are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gain = gains(features.counts(docs.select("text")), features.counts(target))

    def weigh(batches):
        for batch in batches:
            parts = []
            for n, n_words, doc, slot, bucket in features.of(batch.column(1)):
                n_features = np.bincount(doc, minlength=n)
                total = np.bincount(doc, gain[bucket][slot], n).astype(np.int64)
                parts.append((n_words, n_features, total // np.maximum(1, n_features)))
            if parts:
                yield pa.record_batch([batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*parts, strict=True))], names)

    names = ["id", "n_words", "n_features", "weight"]
    kind = f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    weighed = docs.mapInArrow(weigh, kind).withColumns({"score": F.col("weight") + noise, "open": (F.col("n_words") >= least_words) & F.col("id").isNotNull()})
    placed = numbered(weighed, "open", [F.desc("score"), F.col("id")])
    rank = F.when(F.col("open") & (F.col("at") < F.floor(percent * F.col("of") / 100)), F.col("at") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
