"""Quality classifier on random-indexing vectors.

Every word has a sparse random index vector.  A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike lie
close together.  A document is the mean of its words' vectors, with how often
neighbouring words are the same and how long it is.  A network of two layers
turns that into a probability, which is calibrated by one temperature.

Words are hashed into a fixed number of buckets: what is sent to the driver and
to the tasks does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.llm.words import hashed_words, mix, owners, sums, text_chunks

BUCKET_BITS = 14
DIMS = 32
NONZERO = 4
CHUNKS_AT_ONCE = 2


def _index_vectors() -> np.ndarray:
    """For each bucket its non-zero places: dimension, doubled, plus one if negative."""
    h = mix(np.arange(NONZERO << BUCKET_BITS, dtype=np.uint64)).reshape(NONZERO, -1)
    return (h % np.uint64(2 * DIMS)).astype(np.int64)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (mix(words) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vector of every bucket, from the neighbours of its words in all texts."""

    def run(batches):
        index, size = _index_vectors(), DIMS << BUCKET_BITS
        total = np.zeros(2 * size, np.int64)
        left: list[np.ndarray] = []

        def add():
            cells = np.concatenate(left)
            np.add(total, np.bincount(cells, minlength=2 * size), out=total)
            left.clear()

        for batch in batches:
            for data, offsets in text_chunks(batch.column(0)):
                words, first = hashed_words(data, offsets)
                b, doc = _buckets(words), owners(first)
                inner = doc[1:] == doc[:-1]
                a, z = b[:-1][inner], b[1:][inner]
                left.extend(x * (2 * DIMS) + index[j][y] for j in range(NONZERO) for x, y in ((a, z), (z, a)))
                if len(left) >= 2 * NONZERO * CHUNKS_AT_ONCE:
                    add()
        if left:
            add()
        total = (total[::2] - total[1::2]).reshape(-1, DIMS)
        at = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([pa.array(at), *(pa.array(c) for c in total[at].T)], ["bucket", *names])

    names = [f"v{i}" for i in range(DIMS)]
    kinds = ", ".join(f"{n} long" for n in ["bucket", *names])
    rows = docs.select(text_col).mapInArrow(run, kinds).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((1 << BUCKET_BITS, DIMS), np.float32)
    if len(rows):
        values = np.stack([rows.column(n).to_numpy() for n in names], axis=1).astype(np.float64)
        out[rows.column("bucket").to_numpy()] = values / np.maximum(1e-9, np.linalg.norm(values, axis=1, keepdims=True))
    return out


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: mean word vector, share of words equal to the one before, log length."""
    parts = []
    for data, offsets in text_chunks(texts):
        words, first = hashed_words(data, offsets)
        n = np.diff(first)
        filled = np.flatnonzero(n)
        mean = np.zeros((len(n), DIMS + 2), np.float32)
        if len(filled):
            mean[filled, :DIMS] = np.add.reduceat(vectors[_buckets(words)], first[filled], axis=0) / n[filled, None]
            doc = owners(first)
            same = np.r_[False, (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])]
            mean[:, DIMS] = sums(same, first) / np.maximum(n, 1)
        mean[:, DIMS + 1] = np.log1p(n)
        parts.append(mean)
    return np.concatenate(parts) if parts else np.zeros((0, DIMS + 2), np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling of the inputs, both layers and the temperature."""

    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = (x - self.scale[0]) / self.scale[1]
        return (np.tanh(x @ w1 + b1) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
        """``id``, the ``keep`` columns and ``score``: the chance of good quality, 0 to 1.

        Null and empty texts are scored as texts of no words.  Repeated rows each
        get a row.
        """
        model = self

        def run(batches):
            for batch in batches:
                score = model.probability(pooled(batch.column(at), model.vectors)).astype(np.float64)
                yield pa.record_batch([*batch.columns[: len(names)], pa.array(score)], [*names, "score"])

        names = list(dict.fromkeys([id_col, *keep]))
        at = names.index(text_col) if text_col in names else len(names)
        head = [f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names]
        plan = docs.select(*names, *([] if text_col in names else [F.col(text_col).alias("text to score")]))
        return plan.mapInArrow(run, ", ".join([*head, "score double"]))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on log-loss; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    step, size = 0, 128
    for _ in range(max(epochs, 400 * size // max(1, len(x)))):
        order = rng.permutation(len(x))
        for i in range(0, len(x), size):
            at = order[i : i + size]
            h = np.tanh(x[at] @ p[0] + p[1])
            out = 1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -50, 50)))
            d = (out - y[at, None]) * weight[at, None] / len(at)
            dh = d @ p[2].T * (1 - h * h)
            step += 1
            for k, g in enumerate((x[at].T @ dh + 1e-4 * p[0], dh.sum(0), h.T @ d + 1e-4 * p[2], d.sum(0))):
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                p[k] = p[k] - 0.003 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(p)


def fit_quality_model(docs: DataFrame, sample: DataFrame, text_col: str = "text") -> QualityModel:
    """Word vectors from all of ``docs``; the network from ``sample`` (text, label 0 or 1).

    One pooled vector of each sampled text comes to the driver, so the sample must
    be bounded (see ``labelled.labelled_sample``).  A fifth of it calibrates the
    temperature.  With labels of one kind only, or none, every score is that
    label's, or 0.5.
    """
    vectors = word_vectors(docs, text_col)

    def run(batches):
        for batch in batches:
            x = pooled(batch.column(0), vectors)
            yield pa.record_batch([pa.array(list(x), pa.list_(pa.float32())), batch.column(1)], ["x", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "x array<float>, label int").toArrow()
    y = rows.column("label").to_numpy().astype(np.float64)
    plain = (np.zeros(DIMS + 2), np.ones(DIMS + 2))
    if len(set(y)) < 2:
        bias = 0.0 if not len(y) else 6.0 * (2 * y[0] - 1)
        return QualityModel(vectors, plain, (np.zeros((DIMS + 2, 1)), np.zeros(1), np.zeros((1, 1)), np.array([bias])))
    x = np.stack(rows.column("x").to_numpy()).astype(np.float64)
    order = np.lexsort([*x.T, y])  # the same rows in the same order, however they arrived
    x, y = x[order], y[order]
    scale = (x.mean(0), x.std(0) + 1e-3)
    last = np.random.default_rng(11).random(len(x)) < 0.2
    model = QualityModel(vectors, scale, train_network((x[~last] - scale[0]) / scale[1], y[~last]))
    z, t = model.logits(x[last]), y[last]

    def loss(k: float) -> float:
        return np.logaddexp(0, np.where(t == 1, -z, z) / k).mean() if len(t) else k

    return QualityModel(vectors, scale, model.layers, float(min(np.geomspace(0.5, 8, 25), key=loss)))
