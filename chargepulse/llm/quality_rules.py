"""Rule-based quality filter: text statistics and likeness to trusted text.

The statistics reject short and repetitive texts.  The rest is judged by how
much likelier its words are in trusted text than in the raw corpus.  Words and
word pairs are hashed into a fixed number of buckets; a multinomial is counted
over all trusted and one over all raw texts.  A document's score is the mean
log-likelihood ratio of its n-grams, so length does not matter.  It is kept if
the score reaches a threshold.  It is derived once from trusted texts that are left
out of the counts for it, as a text scores higher where its own words were counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.llm.words import IS_BREAK, IS_SPACE, hashed_words, mix, owners, repeats, sums, text_chunks, word_windows

BUCKET_BITS = 16
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
IS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _buckets(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs; pairs that cross documents are marked."""
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = word_windows(words, 2)
    inner = np.ones(len(pairs), bool)
    inner[np.clip(first[1:-1] - 1, 0, None)[(first[1:-1] > 0) & (first[1:-1] < len(words))]] = False
    return (mix(words) >> shift).astype(np.int64), (pairs >> shift).astype(np.int64), inner


def ngram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""

    def run(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for data, offsets in text_chunks(batch.column(0)):
                one, two, inner = _buckets(*hashed_words(data, offsets))
                total += np.bincount(one, minlength=len(total)) + np.bincount(two[inner], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BUCKET_BITS)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


@dataclass(frozen=True)
class QualityRules:
    """What the filter has learned: a weight for each bucket and the threshold."""

    weights: np.ndarray
    threshold: float = -np.inf
    min_words: int = 50
    max_repeated_percent: int = 50

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per document: the statistics, ``base_failed``, ``score`` and ``kept``.

        ``n_words`` counts runs outside ASCII white space, ``word_chars`` their
        characters and ``n_symbols`` the characters ``#*$%&|<>``.  ``n_dup_lines``
        counts lines with a word that equal an earlier one, ``n_repeat_words``
        the words in runs of three that occur twice or more.  Null and empty
        texts have zeros everywhere, score 0 and fail for being short.  Repeated
        rows each get a row; columns other than id and text are not read.
        """
        weights, threshold, low, most = self.weights, self.threshold, self.min_words, self.max_repeated_percent

        def measure(data, offsets):
            words, first = hashed_words(data, offsets)
            n = np.diff(first)
            bare = ~IS_SPACE[data]
            runs = word_windows(words, 3)
            doc = owners(first)
            inner = doc[: len(runs)] == doc[2:] if len(runs) else np.zeros(0, bool)
            often = np.zeros(len(runs), bool)
            often[inner] = repeats(mix(runs[inner] + doc[: len(runs)][inner].astype(np.uint64) * _ODD))[0]
            covered = np.zeros(len(words), bool)
            for j in range(3):
                covered[j : j + len(runs)] |= often
            lines, line_first = hashed_words(data, offsets, apart=IS_BREAK)
            later = repeats(mix(lines + owners(line_first).astype(np.uint64) * _ODD))[1]
            later &= _has_word(data, offsets, bare)
            one, two, inner = _buckets(words, first)
            gain = weights[one]
            gain[: len(two)] += weights[two] * inner
            grams = np.maximum(1, n + np.maximum(0, n - 1))
            score = sums(gain, first) / grams
            repeated = sums(covered, first)
            failed = (n < low) | (100 * repeated > most * n)
            return [
                n, sums(bare & IS_CHARACTER[data], offsets), sums(IS_SYMBOL[data], offsets), sums(later, line_first),
                repeated, failed, score, ~failed & (score >= threshold),
            ]

        def run(batches):
            for batch in batches:
                parts = [measure(*chunk) for chunk in text_chunks(batch.column(1))]
                if parts:
                    columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                    yield pa.record_batch([batch.column(0), *columns], names)

        names = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
        kinds = [docs.schema[id_col].dataType.simpleString(), *["long"] * 5, "boolean", "double", "boolean"]
        return docs.select(id_col, text_col).mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


def _has_word(data: np.ndarray, offsets: np.ndarray, bare: np.ndarray) -> np.ndarray:
    """For every line that is not empty: whether it holds more than white space."""
    line = ~IS_BREAK[data]
    limit = np.zeros(len(data) + 1, bool)
    limit[offsets] = True
    starts = np.flatnonzero(line & (np.r_[True, ~line[:-1]] | limit[:-1])) if len(data) else np.zeros(0, np.int64)
    return np.add.reduceat(bare, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)


def _weights(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in trusted text than in raw text, as a logarithm."""
    smooth = 0.5 * max(1.0, good.sum()) / max(1.0, raw.sum())
    return np.log((good + smooth) / (good + smooth).sum()) - np.log((raw + 0.5) / (raw + 0.5).sum())


def fit_quality_rules(docs: DataFrame, trusted: DataFrame, text_col: str = "text", lost_share: float = 0.002, margin: float = 0.06) -> QualityRules:
    """Learn the buckets' weights from the texts of ``trusted`` and of ``docs``.

    The weights count all trusted texts.  For the threshold a fifth of them is scored
    with weights that count only the others; it lies ``margin`` below the score that
    all but ``lost_share`` of that fifth reach.  Equal texts are in the same part.
    Without trusted texts only the statistics decide.
    """
    apart = F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(5)) == 0
    raw, most, rest = (ngram_counts(d, text_col) for d in (docs, trusted.filter(~apart), trusted.filter(apart)))
    if not (most + rest).sum():
        return QualityRules(np.zeros(len(raw)))
    weights = _weights(most + rest, raw)
    unseen = QualityRules(_weights(most, raw)).score(trusted.filter(apart).withColumn("doc_id", F.lit(0)), text_col=text_col)
    least = unseen.filter("NOT base_failed").agg(F.percentile_approx("score", lost_share, 100_000)).first()[0]
    return QualityRules(weights) if least is None else QualityRules(weights, least - margin)
