"""Sampling a corpus to target shares of its sources, languages and topics.

The tokens of all documents are counted in cells, one for each combination of the
values that the targets name.  Iterative proportional fitting rakes the cells'
weights until every marginal meets its targets.  A document is then drawn with its
cell's probability, by a hash of its id and text, so a repeated run draws the same
ones.

The number of cells is bounded by the targets, not by the data: values without a
target share one cell for each dimension.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

OTHER = "(other)"
Targets = dict[str, dict[str, float]]


def _named(dimension: str, targets: Targets) -> Column:
    return F.when(F.col(dimension).isin(list(targets[dimension])), F.col(dimension)).otherwise(OTHER)


def _filled(weight: np.ndarray, most: np.ndarray, total: float) -> np.ndarray:
    """``weight`` times one factor, but nowhere above ``most``, summing to ``total`` (or to all of ``most``)."""
    out, whole = np.zeros(len(weight)), np.zeros(len(weight), bool)
    while (rest := ~whole & (weight > 0)).any():
        out[rest] = weight[rest] * max(0.0, total - most[whole].sum()) / weight[rest].sum()
        if not (over := rest & (out > most)).any():
            break
        out[over] = most[over]
        whole |= over
    return out


def rake(tokens: np.ndarray, codes: np.ndarray, shares: list[np.ndarray], keep: float = 0.0, sweeps: int = 500) -> np.ndarray:
    """Weights of the cells, summing to 1, whose marginals are ``shares``.

    ``codes`` has a row per dimension with each cell's value.  No cell gets more than it
    can fill when the share ``keep`` of all tokens is drawn.  A value too scarce for its
    share is taken whole, and the others take over what it lacks in proportion.
    """
    weight = tokens / tokens.sum()
    most = weight / keep if keep else np.full(len(tokens), np.inf)
    for _ in range(sweeps):
        before = weight
        for code, share in zip(codes, shares, strict=True):
            cells = [np.flatnonzero(code == v) for v in range(len(share))]
            want = _filled(np.where([weight[c].sum() > 0 for c in cells], share, 0), np.array([most[c].sum() for c in cells]), 1.0)
            weight = weight.copy()
            for c, w in zip(cells, want, strict=True):
                weight[c] = _filled(weight[c], most[c], w)
        if np.abs(weight - before).max() < 1e-12:
            break
    return weight


def largest_miss(weight: np.ndarray, codes: np.ndarray, shares: list[np.ndarray]) -> float:
    """How far the marginals of ``weight`` are from ``shares`` at most."""
    return max(float(np.abs(np.bincount(code, weight, len(share)) - share).max()) for code, share in zip(codes, shares, strict=True))


def mixed_sample(docs: DataFrame, targets: Targets, keep: float = 0.5, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """The sampled rows of ``docs`` with ``n_tokens``, ``probability`` and ``weight``.

    ``targets`` gives for columns of ``docs`` the share of tokens that single values
    should have; shares of a column sum to 1 at most, and all other values, nulls
    included, share the rest.  Tokens are runs without white space.  The share
    ``keep`` of all tokens is drawn, whatever the targets: values too scarce for theirs
    are taken whole, and a warning says how far the shares are then off.  ``weight`` is
    what a token of the document stands for, in units of the mean, which corrects for
    this.  Documents without tokens are left out.  Columns that already have one of the
    three names are replaced.
    """
    names = list(targets)
    cells_of = [f"cell of {n}" for n in names]
    counted = docs.withColumn("n_tokens", F.regexp_count(text_col, F.lit(r"\S+")).cast("long")).filter("n_tokens > 0")
    counted = counted.withColumns({c: _named(n, targets) for c, n in zip(cells_of, names, strict=True)})
    cells = counted.groupBy(*cells_of).agg(F.sum("n_tokens").alias("n")).orderBy(*cells_of).collect()
    spark = docs.sparkSession
    schema = ", ".join([*(f"`{c}` string" for c in cells_of), "probability double", "weight double"])
    rows = []
    if cells:
        values = [[*targets[n], OTHER] for n in names]
        shares = [np.array([*targets[n].values(), max(0.0, 1 - sum(targets[n].values()))]) for n in names]
        codes = np.array([[v.index(c[i]) for c in cells] for i, v in enumerate(values)])
        tokens = np.array([c.n for c in cells], float)
        weight, drawn = rake(tokens, codes, shares), rake(tokens, codes, shares, keep)
        if (miss := largest_miss(drawn, codes, shares)) > 0.01:
            log.warning("the sample misses its target shares by up to %.3f", miss)
        p = np.minimum(1, drawn * keep * tokens.sum() / tokens)
        rows = [(*c[: len(names)], float(q), float(w * tokens.sum() / (n * q))) for c, n, w, q in zip(cells, tokens, weight, p, strict=True) if q > 0]
    plan = spark.createDataFrame(rows, schema)  # no larger than the product of the targets
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 52)) / float(1 << 52)
    counted = counted.drop("probability", "weight")
    return counted.join(F.broadcast(plan), cells_of).filter(draw < F.col("probability")).drop(*cells_of)

