"""Approximate nearest neighbours by largest inner product, on a neighbour graph.

``build_graph`` links every vector with its nearest ones by NN-descent: a rough graph
comes from comparing blocks along random directions, and is then refined by joins:
two vectors that share a neighbour are likely neighbours themselves.  It is refined
until few edges change, however many rounds a table needs.  The search walks that
graph greedily for all queries at once, a join for each step, until no query has an
unvisited node among its best ones.

Equal vectors are one node, however many rows have them.  All steps are joins on node
ids with lists of bounded length; nothing that grows with the table is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.session import materialize

BLOCK = 512
OFFERS = 8


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _top(rows: DataFrame, by: str, order: list[Column], most: int) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("place") <= most)


def vector_nodes(vectors: DataFrame, id_col: str, vector_col: str, most: int) -> DataFrame:
    """(id, node): the smallest ids, ``most`` at most, of each different vector.

    ``node`` is the smallest of them.  Rows without id or vector, and vectors that
    are zero or hold null, infinite or undefined components, are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine).select(
        F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: x + 0.0).alias("vector")
    )
    rows = rows.withColumn("key", F.sha2(F.array_join(F.transform("vector", lambda x: x.cast("string")), ","), 256))
    return _top(rows.dropDuplicates(["id", "key"]), "key", [F.col("id")], most).select("id", "vector", "key", F.min("id").over(Window.partitionBy("key")).alias("node"))


def _packed(nodes: DataFrame) -> DataFrame:
    """(id, v): vectors as 16-bit floats, scaled so that the longest has length 1."""
    norm = F.sqrt(_dot("vector", "vector"))
    longest = nodes.agg(F.max(norm)).first()[0] or 1.0

    def run(batches):
        for batch in batches:
            if len(batch):
                x = (np.stack(batch.column(1).to_numpy(zero_copy_only=False)) / longest).astype(np.float16)
                yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in x], pa.binary())], ["id", "v"])

    return materialize(nodes.select("id", "vector").mapInArrow(run, "id long, v binary"), "packed-vectors")


def _matrix(vectors: pa.Array) -> np.ndarray:
    at = np.frombuffer(vectors.buffers()[1], np.int32)[vectors.offset : vectors.offset + len(vectors) + 1]
    return np.frombuffer(vectors.buffers()[2], np.float16)[at[0] // 2 : at[-1] // 2].reshape(len(vectors), -1).astype(np.float32)


def _offers(ids: np.ndarray, x: np.ndarray, worst: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """For each vector the ``most`` nearest others that beat its worst neighbour."""
    near = x @ x.T
    np.fill_diagonal(near, -2)
    most = min(most, len(ids) - 1)
    best = np.argpartition(-near, most - 1, axis=1)[:, :most] if most else np.zeros((len(ids), 0), np.int64)
    score = np.take_along_axis(near, best, 1)
    row, column = np.nonzero(score > worst[:, None])
    return ids[row], ids[best[row, column]], score[row, column]


def _edges(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch([np.concatenate(c) for c in zip(*parts, strict=True)], ["a", "b", "near"])


def _first_graph(packed: DataFrame, degree: int, turn: int) -> DataFrame:
    """Nearest others within blocks of vectors that lie on the same sides of random planes."""

    def sides(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                planes = np.random.default_rng(turn).normal(size=(x.shape[1], 24))
                code = ((x @ planes > 0) @ (1 << np.arange(24)[::-1])).astype(np.int64)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(code)], ["id", "v", "code"])

    def compare(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                x = _matrix(block.column(1))
                yield _edges([_offers(block.column(0).to_numpy(), x, np.full(len(x), -2.0), degree)])

    coded = packed.mapInArrow(sides, "id long, v binary, code long")
    return coded.repartitionByRange("code", "id").sortWithinPartitions("code", "id").select("id", "v").mapInArrow(compare, "a long, b long, near float")


def _around(graph: DataFrame, back: int, turn: int) -> DataFrame:
    """(a, b): neighbours of each node and ``back`` of those that have it as theirs."""
    reverse = _top(graph.select(F.col("b").alias("a"), F.col("a").alias("b")), "a", [F.xxhash64("a", "b", F.lit(turn)), F.col("b")], back)
    return graph.select("a", "b").union(reverse.select("a", "b")).distinct()


def _refined(graph: DataFrame, packed: DataFrame, degree: int, back: int, turn: int) -> DataFrame:
    """Offer to each other the neighbours of every node, and keep the nearest."""

    def meet(batches):
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            ids, worst = flat.field("b").to_numpy(), flat.field("worst").to_numpy()
            x, at = _matrix(flat.field("v")), members.offsets.to_numpy() - members.offsets[0].as_py()
            parts = [_offers(ids[i:j], x[i:j], worst[i:j], OFFERS) for i, j in zip(at[:-1], at[1:], strict=True) if j - i > 1]
            if parts:
                yield _edges(parts)

    worst = graph.groupBy("a").agg(F.when(F.count("*") >= degree, F.min("near")).otherwise(-2.0).cast("float").alias("worst"))
    known = packed.join(worst.withColumnRenamed("a", "id"), "id").withColumnRenamed("id", "b")
    groups = _around(graph, back, turn).join(known, "b").groupBy("a").agg(F.collect_list(F.struct("b", "worst", "v")).alias("members"))
    offers = groups.select("members").mapInArrow(meet, "a long, b long, near float")
    return _nearest(graph.withColumn("new", F.lit(False)).union(offers.withColumn("new", F.lit(True))), degree)


def _nearest(edges: DataFrame, degree: int) -> DataFrame:
    once = edges.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("new").alias("new"))
    return _top(once, "a", [F.desc("near"), F.col("b")], degree).select("a", "b", "near", "new")


def build_graph(packed: DataFrame, degree: int = 60, back: int = 40, starts: int = 4, settled: float = 0.05) -> DataFrame:
    """(a, b, near): the ``degree`` nearest neighbours found for every node.

    Refining ends when at most the share ``settled`` of the edges is new.  Edges are
    only ever replaced by nearer ones, so it does end.
    """
    first = _first_graph(packed, degree, 0)
    for turn in range(1, starts):
        first = first.union(_first_graph(packed, degree, turn))
    graph = materialize(_nearest(first.withColumn("new", F.lit(True)), degree), "graph")
    turn, changed = 0, 1.0
    while changed > settled:
        graph = materialize(_refined(graph.drop("new"), packed, degree, back, turn), "graph")
        changed = graph.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0.0
        turn += 1
    return graph.drop("new")


def _unvisited(best: int) -> Column:
    return F.filter(F.slice("pool", 1, best), lambda p: ~p["seen"])


def _walk(pool: DataFrame, near: DataFrame, packed: DataFrame, beam: int, best: int, width: int) -> DataFrame:
    """One step for all queries: visit ``beam`` unvisited nodes among the ``best`` of each pool."""

    def merge(batches):
        for batch in batches:
            rows = []
            pools, fresh = batch.column(2), batch.column(3)
            for i in range(len(batch)):
                ids, scores, seen = (np.array(pools[i].values.field(n).to_numpy(zero_copy_only=False)) for n in ("id", "near", "seen"))
                todo = np.flatnonzero(~seen[:best])[:beam]
                seen[todo] = True
                if fresh[i].is_valid and len(fresh[i]):
                    new = fresh[i].values
                    q = np.frombuffer(batch.column(1)[i].as_buffer(), np.float16).astype(np.float32)
                    more = new.field("id").to_numpy()
                    other = ~np.isin(more, ids)
                    ids = np.r_[ids, more[other]]
                    scores = np.r_[scores, (_matrix(new.field("v")) @ q)[other]]
                    seen = np.r_[seen, np.zeros(other.sum(), bool)]
                order = np.lexsort((ids, -scores))[:width]
                rows.append([{"id": int(a), "near": float(b), "seen": bool(c)} for a, b, c in zip(ids[order], scores[order], seen[order], strict=True)])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(rows, pool_type)], ["query", "q", "pool"])

    pool_type = pa.list_(pa.struct([("id", pa.int64()), ("near", pa.float32()), ("seen", pa.bool_())]))
    next_nodes = pool.select("query", F.explode(F.slice(_unvisited(best), 1, beam)).alias("p"))
    found = next_nodes.select("query", F.col("p.id").alias("a")).join(near, "a").select("query", F.col("b").alias("id")).distinct()
    fresh = found.join(packed, "id").groupBy("query").agg(F.collect_list(F.struct("id", "v")).alias("fresh"))
    kind = "query long, q binary, pool array<struct<id:long,near:float,seen:boolean>>"
    return materialize(pool.join(fresh, "query", "left").select("query", "q", "pool", "fresh").mapInArrow(merge, kind), "pools")


def nearest_neighbours(vectors: DataFrame, queries: Column, most: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       beam: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``most`` nearest other rows of chosen rows.

    ``queries`` selects rows of ``vectors``; each starts its walk at its own node.
    ``score`` is the inner product of the original vectors in double precision; the
    largest comes first and ties go to the smaller id.  Rows without id or vector, and
    vectors that are zero or hold null, infinite or undefined components, are neither
    queries nor results.  A table with fewer other rows yields them all where the
    graph connects them.  Repeated ids with one vector count once.
    """
    rows = materialize(vector_nodes(vectors, id_col, vector_col, most + 1), "vector-nodes")
    nodes = rows.filter("id = node")
    packed = _packed(nodes)
    graph = build_graph(packed)
    near = materialize(_around(graph, 10, -1), "near")
    keys = vector_nodes(vectors.filter(queries), id_col, vector_col, (1 << 31) - 1).select(F.col("id").alias("query_id"), "key")
    asked = materialize(keys.join(nodes.select("key", "node"), "key").select("query_id", "node"), "queries")
    start = F.array(F.struct(F.col("id"), F.lit(1.0).cast("float").alias("near"), F.lit(False).alias("seen")))
    pool = asked.select(F.col("node").alias("id")).distinct().join(packed, "id").select(F.col("id").alias("query"), F.col("v").alias("q"), start.alias("pool"))
    while not pool.filter(F.size(_unvisited(most)) > 0).isEmpty():
        pool = _walk(pool, near, packed, beam, most, 3 * most)
    pairs = pool.select("query", F.explode("pool.id").alias("node"))
    scored = (
        pairs.join(nodes.select("node", F.col("vector").alias("x")), "node")
        .join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("y")), "query")
        .select("query", "node", _dot("x", "y").alias("score"))
    )
    members = _top(scored.join(rows.select("id", "node"), "node"), "query", [F.desc("score"), F.col("id")], most + 1)
    found = members.select(F.col("query").alias("node"), "id", "score").join(asked, "node").filter("id <> query_id")
    return _top(found, "query_id", [F.desc("score"), F.col("id")], most).select("query_id", F.col("place").alias("rank"), F.col("id").alias("vec_id"), "score")
