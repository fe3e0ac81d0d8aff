"""Groups of documents whose sets of word shingles are nearly equal.

The join is exact.  A document is the set of its distinct runs of five words,
lower-cased in A-Z.  Two sets link when ``100 * |both| >= percent * |either|``;
such sets differ in at most ``H = |smaller| * (100 - percent) / percent``
shingles.  The universe of shingles is therefore cut into segments: with more
than ``H`` non-empty segments one of them holds exactly the same shingles in
both sets, and its hash is a signature that they share.

* The number of segments depends on the band of the set's size.  A set also
  writes signatures for the band below, where smaller partners may be.
* A segment may also carry its one-deletion neighbourhood (the hash without each
  of its shingles in turn), which catches a difference of one and counts twice.
  ``allocation`` picks the cheapest mix for each band.
* Passages that many documents share go into one segment that is left out, so they
  make no candidates.
* A set that leaves too many segments empty repeats the cut with another hash
  until one is good enough, so no pair is lost.

Signatures are shuffled, never pairs of all members.  Near copies share many signatures,
most of them with the same least member, so they meet in one group under that member.
The members of a group are compared with one of them, and then with a few in other
components, round after round.  Only members that stay apart are compared with the rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.llm.components import connected_components
from chargepulse.llm.words import LOWER_CODES, hashed_words, mix, text_chunks, word_windows
from chargepulse.session import materialize, small_batches

FILTER_BITS = 23
PARITY_BITS = 10
LONGS = 1 << (PARITY_BITS - 6)
SEEN_SETS = 200_000
#: Comparing with fresh leads ends when a round adds so few links to those found before.
FEW = 0.02
LEADS = 8
#: The size of a set and the parts of its parities, as columns.
Sketch = tuple[Column, list[Column]]
_STEP = np.uint64(0xD1B54A32D192ED03)


@lru_cache
def bands(percent: int) -> np.ndarray:
    """First set size of each band; a linked partner is at most one band away."""
    first = [-(-percent // (100 - percent)) if percent < 100 else 1 << 39]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


@lru_cache(maxsize=None)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """(segments, how many of them have one-deletion neighbourhoods, units needed).

    A plain segment is worth one unit and costs one signature.  A segment with
    its neighbourhood is worth two and costs one signature more per shingle.
    Segments of none or one shingle match unrelated sets, at a cost of two.
    """
    low, high = bands(percent)[band : band + 2]
    units = int((high - 1) * (100 - percent) // percent) + 1

    def cost(deep: int) -> float:
        size = low / (units - deep)
        return deep * size + (units - deep) * (1 + 2 * np.exp(-size) * (1 + size))

    deep = min(range(min(units // 2, 8) + 1), key=cost)
    count = units - deep
    return (count if count == 1 else count + 2 + count // 12), deep, units


def shingle_sets(texts: pa.Array, words: int):
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for data, offsets in text_chunks(texts):
        hashes, first = hashed_words(data, offsets, LOWER_CODES)
        windows = word_windows(hashes, words)
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if hi - lo >= words:
                s = np.sort(windows[lo : hi - words + 1])
                yield s[np.r_[True, s[1:] != s[:-1]]]
            else:
                yield word_windows(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0]


def set_key(s: np.ndarray) -> int:
    """One signed 64-bit hash for the whole set."""
    return int(mix(mix(s + _STEP).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def _cut(s: np.ndarray, rare: np.ndarray, band: int, percent: int) -> list[np.ndarray]:
    count, deep, units = allocation(band, percent)
    out, worth, turn = [], 0, 0
    while worth < units:
        if turn == 0:
            h = rare
        else:
            h = s if turn == 1 else np.sort(mix(s + np.array([turn], np.uint64) * _STEP))
        turn += 1
        if not len(h):
            continue
        segment = ((h >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        start = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        sizes = np.diff(np.r_[start, len(h)])
        value = mix(h ^ _STEP)
        total = np.add.reduceat(value, start) + mix(segment[start] + np.array([(band << 40) + (turn << 32)], np.uint64) * _STEP)
        out.append(mix(total))
        rich = (segment[start] < deep) & (sizes > 1)
        if rich.any():
            each = np.repeat(rich, sizes)
            out.append(mix(np.repeat(total, sizes)[each] - value[each]))
        worth = len(start) + int(rich.sum())
    return out


def signatures(s: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of which two linked, different sets share at least one.

    ``common`` (sorted) holds shingles of passages that many documents share.  The
    first cut puts them into a segment that is not used, as it would match all of
    those documents.
    """
    edges = bands(percent)
    if len(s) < edges[0]:
        return s[:0]  # so small a set links only with its equals
    rare = s
    if len(common):
        rare = s[common[np.minimum(np.searchsorted(common, s), len(common) - 1)] != s]
    band = int(np.searchsorted(edges, len(s), side="right")) - 1
    out = _cut(s, rare, band, percent)
    if band and len(s) * percent <= (edges[band] - 1) * 100:
        out += _cut(s, rare, band - 1, percent)
    return np.concatenate(out)


def common_shingles(docs: DataFrame, rows: int, words: int, sample: int = 5_000, least: int = 4, most: int = 100_000) -> np.ndarray:
    """Shingles that occur in several different texts of a sample, sorted.

    They only steer how sets are cut; any choice gives the same links.
    """

    def run(batches):
        seen: set = set()
        for batch in batches:
            for key, s in _first_seen(batch.column(0), words, seen):
                yield pa.record_batch([s.view(np.int64), np.full(len(s), key)], ["shingle", "set_key"])

    part = F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(1, rows))
    found = docs.filter(part).select(docs.columns[1]).mapInArrow(run, "shingle long, set_key long").distinct()
    often = found.groupBy("shingle").count().filter(F.col("count") >= least).orderBy(F.desc("count"), "shingle").limit(most)
    return np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def _first_seen(texts, words, seen: set):
    """(key, set) of non-empty sets, mostly once in a task, however many copies there are."""
    for s in shingle_sets(texts, words):
        if len(s) and (key := set_key(s)) not in seen:
            if len(seen) >= SEEN_SETS:
                seen.clear()
            seen.add(key)
            yield key, s


def _keyed(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
            n, keys = zip(*sets, strict=True) if sets else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64())], names)

    names = ["id", "n_shingles", "set_key"]
    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, n_shingles long, set_key long")


def _signed(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    def run(batches):
        seen: set = set()
        for batch in batches:
            found, keys, size = [], [], 0
            for key, s in _first_seen(batch.column(1), words, seen):
                found.append(signatures(s, percent, common))
                keys.append(np.full(len(found[-1]), key))
                size += len(found[-1])
                if size > 100_000:
                    yield pa.record_batch([np.concatenate(found).view(np.int64), np.concatenate(keys)], ["signature", "set_key"])
                    found, keys, size = [], [], 0
            if size:
                yield pa.record_batch([np.concatenate(found).view(np.int64), np.concatenate(keys)], ["signature", "set_key"])

    return docs.mapInArrow(run, "signature long, set_key long")


def _sets_of(docs: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """The shingles of the sets in ``keys``, each once.

    A bitmap of fixed size lets most other documents go before the shuffle.
    When it fills up it lets all pass, which changes no result.
    """
    slot = f"set_key & {(1 << FILTER_BITS) - 1}"
    bits = (
        keys.selectExpr(f"shiftright({slot}, 6) AS at", f"shiftleft(1L, int({slot}) & 63) AS bit")
        .groupBy("at")
        .agg(F.expr("bit_or(bit)").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    names = ["set_key", "n", "parities", "shingles"]

    def run(batches):
        seen: set = set()
        for batch in batches:
            got, size = [], 0
            for key, s in _first_seen(batch.column(1), words, seen):
                at = key & ((1 << FILTER_BITS) - 1)
                if int(table[at >> 6]) >> (at & 63) & 1:
                    got.append((key, len(s), parities(s), s.tobytes()))
                    size += 8 * len(s)
                if size > 8 << 20:
                    yield pa.record_batch([pa.array(c) for c in zip(*got, strict=True)], names)
                    got, size = [], 0
            if got:
                yield pa.record_batch([pa.array(c) for c in zip(*got, strict=True)], names)

    return docs.mapInArrow(run, "set_key long, n long, parities array<long>, shingles binary").dropDuplicates(["set_key"])


def parities(s: np.ndarray) -> list[int]:
    """For each of equal ranges of hashes, one bit: whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as bits, which needs no look at the
    sets themselves.
    """
    odd = np.bincount((s >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _may_link(x: Sketch, y: Sketch, percent: int) -> Column:
    """False if sizes or parities of two sets prove that they differ too much."""
    (x_n, x_parities), (y_n, y_parities) = x, y
    bits = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(x_parities, y_parities, strict=True)), F.lit(0))
    both = x_n + y_n
    return (100 * F.least(x_n, y_n) >= percent * F.greatest(x_n, y_n)) & (bits * (100 + percent) <= both * (100 - percent))


def _sketched(members: DataFrame, mark: str) -> DataFrame:
    """``members`` as the side x or y of a join; each part of the parities is a column, which is quickest to compare."""
    parts = (F.col("parities")[i].alias(f"{mark}_{i}") for i in range(LONGS))
    return members.select("least", F.col("set_key").alias(mark), *(F.col(c).alias(f"{mark}_{c}") for c in ("root", "in_main", "n")), *parts)


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(x) + len(y) - np.count_nonzero(np.diff(np.sort(np.concatenate([x, y])))) - 1
    return 100 * both >= percent * (len(x) + len(y) - both)


def _links(pairs: DataFrame, sets: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs (x, y) of set keys whose sets are similar enough; only the sets of these pairs are shuffled."""

    def run(batches):
        for batch in batches:
            keep = [_similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent) for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = materialize(pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct(), f"{name}-pairs")
    used = pairs.select(F.explode(F.array("x", "y")).alias("set_key")).distinct()
    sets = sets.join(used, "set_key", "left_semi")
    x, y = (sets.select(F.col("set_key").alias(m), F.col("shingles").alias(f"of {m}")) for m in "xy")
    compared = pairs.join(x, "x").join(y, "y").select("x", "y", "of x", "of y").mapInArrow(run, "x long, y long")
    return materialize(compared, f"{name}-links")


def _led(near: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (x, y) of members of a group and its leads, in different components, that may link.

    The lead is the least member first, and in later turns a few that are drawn anew for each
    group.  Sketches of the leads come along with the group, so a pair that they rule
    out never becomes a row.
    """

    def sketch(row: Column) -> Sketch:
        return row["n"], [row["parities"][i] for i in range(LONGS)]

    this = F.struct("set_key", "root", "n", "parities")
    order = [F.xxhash64("least", "set_key", F.lit(turn * LEADS + i)) for i in range(LEADS)] if turn else [F.col("set_key")]
    leads = near.groupBy("least").agg(
        F.array_distinct(F.array(*(F.min_by(this, by) for by in order))).alias("leads"), F.min("root").alias("a"), F.max("root").alias("b")
    )
    fit = F.filter("leads", lambda lead: (lead["root"] != F.col("root")) & _may_link(sketch(lead), sketch(this), percent))
    return near.join(leads.filter("a <> b"), "least").select(F.col("set_key").alias("x"), F.explode(fit["set_key"]).alias("y"))


def _across(near: DataFrame, percent: int) -> DataFrame:
    """Pairs of one group that lie in different components and may link.

    Such a pair has a member outside the group's commonest component, so only those
    members are joined with the rest.
    """
    mains = near.groupBy("least", "root").agg(F.count("*").alias("n")).groupBy("least").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    members = materialize(near.join(mains.filter("roots > 1"), "least").withColumn("in_main", F.col("root") == F.col("main")), "unsettled-sets")
    x, y = _sketched(members.filter("NOT in_main"), "x"), _sketched(members, "y")
    once = F.col("y_in_main") | (F.col("x") < F.col("y"))  # where both are outside, one order of the pair is enough
    sketches = ((F.col(f"{m}_n"), [F.col(f"{m}_{i}") for i in range(LONGS)]) for m in "xy")
    return x.join(y, "least").filter((F.col("x_root") != F.col("y_root")) & once & _may_link(*sketches, percent)).select("x", "y")


def _components(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all linked sets; ``near`` has the groups in which linked sets meet.

    The members of each group are compared with its least one, then with a few others
    in other components, as long as this adds more than a few links.  These
    rounds grow with the number of members.  Only what they leave apart is compared
    in pairs.
    """
    members = materialize(near.join(sets.select("set_key", "n", "parities"), "set_key"), "group-members")
    links = _links(_led(members.withColumn("root", F.col("set_key")), percent, 0), sets, percent, "lead")
    found = new = links.count()
    turn = 1
    while True:
        roots = connected_components(links)
        named = members.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        named = materialize(named, "named-members")
        if new <= FEW * found:
            break
        more = _links(_led(named, percent, turn), sets, percent, "lead")
        new = more.count()
        found, turn, links = found + new, turn + 1, more.union(roots.select("root", "node"))
    more = _links(_across(named, percent), sets, percent, "late")
    return roots if more.isEmpty() else connected_components(more.union(roots.select("root", "node")))


def _meetings(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """(least, set_key) of the sets that share a signature, by the least of them."""
    group = Window.partitionBy("signature")
    signed = _signed(docs, words, percent, common).withColumns({"least": F.min("set_key").over(group), "last": F.max("set_key").over(group)})
    return materialize(signed.filter("least <> last").select("least", "set_key").distinct(), "near-sets")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included.  A text with fewer than ``words`` words is one shingle.  A
    null, empty or blank text has no shingles and is a group of its own.  Rows
    that repeat an id each get a row; a null id stays null.  Other columns of
    ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col), F.col(text_col))
    with small_batches(docs.sparkSession):
        keyed = materialize(_keyed(docs, words), "set-keys")
        near = _meetings(docs, words, percent, common_shingles(docs, keyed.count(), words))
        sets = materialize(_sets_of(docs, near.select("set_key").distinct(), words), "shingle-sets")
        roots = _components(near, sets, percent)
    named = keyed.join(roots, keyed["set_key"] == roots["node"], "left").select(
        "id", "n_shingles", F.coalesce("root", "set_key").alias("root")
    )
    # Read back from a table, so that the join with a very large group can be split over tasks.
    least = materialize(named.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least")), "least-ids")
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id")
    )
