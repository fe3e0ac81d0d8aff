"""Toxicity by compression distance.

Two zstandard dictionaries are built: one of words that toxic texts use, one of
ordinary words.  Each word of a document is a window of its own, set between
fixed marks that every dictionary entry has too.  A toxic word then compresses
to a single reference into the toxic dictionary and takes clearly more bytes
with the ordinary one.  Long clean texts have some such windows too, so their number
is compared with what clean text of the same length yields.  That rate and the
thresholds are calibrated on labelled texts.

Which words are toxic is counted by the different words that precede them, not by
documents: a passage that was copied a thousand times counts once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = (b"{word: ", b" :ends}")
CACHE = 200_000
SPLIT = r"[\x09-\x0D ]+"


def word_contexts(sample: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): after how many different words each word stands."""
    words = F.filter(F.split(F.lower("text"), SPLIT), lambda w: (w != "") & (F.octet_length(w) <= 64))
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))
    return (
        sample.select("label", words.alias("words"))
        .select("label", F.explode(pairs).alias("p"))
        .filter("p.word IS NOT NULL")
        .groupBy("p.word", "p.before")
        .agg(F.max("label").alias("toxic"), F.min("label").alias("clean"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("clean") == 0).alias("ordinary"))
    )


def toxic_words(contexts: DataFrame, most: int, evidence: float = 15.0, ratio: float = 8.0) -> list[str]:
    """The words tied most strongly to toxic texts, by their log-likelihood ratio."""
    total = contexts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not total or not total[0] or not total[1]:
        return []
    share = total[0] / (total[0] + total[1])
    both = F.col("toxic") + F.col("ordinary")
    gain = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * share))
        + F.when(F.col("ordinary") > 0, F.col("ordinary") * F.log(F.col("ordinary") / (both * (1 - share)))).otherwise(0)
    )
    likely = contexts.filter(F.col("toxic") / total[0] > ratio * F.col("ordinary") / total[1]).withColumn("gain", gain)
    return [r.word for r in likely.filter(F.col("gain") > evidence).orderBy(F.desc("gain"), "word").limit(most).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the calibrated thresholds."""

    toxic: bytes
    ordinary: bytes
    full_length: int = 0
    least_saving: int = 2
    windows: int = 2
    clean_rate: float = 0.0

    def limit(self, n_words: np.ndarray) -> np.ndarray:
        """How many toxic windows make a text of so many words toxic.

        The root of a count scatters equally around any mean, so the distance from
        the clean mean is the same at every length.
        """
        return (np.sqrt(self.windows - 0.5) + np.sqrt(self.clean_rate * n_words)) ** 2

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.toxic, self.ordinary):
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=128, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                write_checksum=False, write_dict_id=False, strategy=zstandard.STRATEGY_BTOPT, min_match=3, search_log=4,
            )
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            out.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=data))
        return out

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
        """``id``, the ``keep`` columns, ``n_words``, ``toxic_windows`` and ``score`` (0 to 1).

        A score of 0.5 or more means toxic.  Null and empty texts have no windows
        and score 0.  Repeated rows each get a row.
        """
        model = self

        def run(batches):
            verdicts = _Verdicts(model)
            for batch in batches:
                texts = batch.column(at).cast(pa.large_binary())
                counts = [(len(v), sum(v)) for v in (verdicts.of(t.as_py()) for t in texts)]
                words, n = np.array(counts, np.int64).reshape(-1, 2).T
                score = n / (n + model.limit(words))
                columns = [*batch.columns[: len(names)], pa.array(words), pa.array(n), pa.array(score)]
                yield pa.record_batch(columns, [*names, "n_words", "toxic_windows", "score"])

        names = list(dict.fromkeys([id_col, *keep]))
        at = names.index(text_col) if text_col in names else len(names)
        head = [f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names]
        plan = docs.select(*names, *([] if text_col in names else [F.col(text_col).alias("text to score")]))
        return plan.mapInArrow(run, ", ".join([*head, "n_words long", "toxic_windows long", "score double"]))


class _Verdicts(dict):
    """Whether a word is toxic; verdicts of recent words are kept."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.toxic, self.ordinary = model.compressors() if model.toxic else (None, None)

    def __missing__(self, word: bytes) -> bool:
        window = MARKS[0] + word + MARKS[1]
        length = len(self.toxic.compress(window))
        out = length <= self.model.full_length and len(self.ordinary.compress(window)) - length >= self.model.least_saving
        self[word] = out
        return out

    def of(self, text: bytes | None) -> list[bool]:
        if not text or not self.toxic:
            return []
        if len(self) > CACHE:
            self.clear()
        return list(map(self.__getitem__, text.lower().split()))


def _dictionaries(sample: DataFrame, most_toxic: int, most_ordinary: int) -> ToxicityModel:
    """Both dictionaries and the length of a toxic window; empty if nothing is known."""
    contexts = word_contexts(sample).persist()
    toxic = toxic_words(contexts, most_toxic)
    if not toxic:
        contexts.unpersist()
        return ToxicityModel(b"", b"")
    common = [r.word for r in contexts.filter("ordinary > 1").orderBy(F.desc("ordinary"), "word").limit(most_ordinary).collect()]
    contexts.unpersist()
    window = [MARKS[0] + w.encode() + MARKS[1] for w in toxic]
    model = ToxicityModel(*(b"".join(MARKS[0] + w.encode() + MARKS[1] for w in reversed(words)) for words in (toxic, common)))
    lengths = [len(model.compressors()[0].compress(w)) for w in window]
    return replace(model, full_length=int(np.quantile(lengths, 0.8, method="higher")))


def fit_toxicity(sample: DataFrame, most_toxic: int = 2_000, most_ordinary: int = 8_000) -> ToxicityModel:
    """Learn from ``sample`` (text, label 0 or 1), see ``labelled.labelled_sample``.

    The dictionaries hold the words of all texts.  How often clean text hits them, and
    how many hits are too many, is counted on a quarter of the texts with dictionaries
    of the others, as chosen words are rare in the very texts they were chosen from.
    Without toxic or without ordinary examples nothing is known and every text
    scores 0.
    """
    model = _dictionaries(sample, most_toxic, most_ordinary)
    if not model.toxic:
        return model
    apart = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(4)) == 0
    part, unseen = _dictionaries(sample.filter(~apart), most_toxic, most_ordinary), sample.filter(apart)
    if not part.toxic:
        part, unseen = model, sample
    counted = part.score(unseen, "label").groupBy("label", "n_words", "toxic_windows").count().collect()
    label, words, hits, n = np.array(counted, np.int64).reshape(-1, 4).T
    clean = label == 0
    model = replace(model, clean_rate=float((hits * n)[clean].sum() / max(1, (words * n)[clean].sum())))
    wrong = {k: n[(hits >= replace(model, windows=k).limit(words)) == clean].sum() for k in (1, 2, 3)}
    return replace(model, windows=min(wrong, key=lambda k: (wrong[k], abs(k - 2))))
