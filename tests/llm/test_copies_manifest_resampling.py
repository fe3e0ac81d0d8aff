from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chargepulse.llm.exact_copies import exact_copies
from chargepulse.llm.manifest import checked_manifest
from chargepulse.llm.ordering import numbered
from chargepulse.llm.resampling import Features, interned, resampled, xxhash64
from tests.llm import reference


def _copies(docs, **options):
    rows = exact_copies(docs, **options).collect()
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert kept.keys() == {r.text_sha256 for r in rows} and set(kept.values()) <= {1}
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    return Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows)


def test_equal_texts_match_plain_grouping(odd_docs, odd_rows, spark):
    assert _copies(odd_docs) == reference.equal_texts(odd_rows)
    no_ids = [(None, "a"), (None, "a "), (None, "a\n"), (None, None)]
    assert _copies(spark.createDataFrame(no_ids, "doc_id long, text string")) == reference.equal_texts(no_ids)


@pytest.fixture
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_large_groups_over_many_partitions(spark, small_batches, fan_in):
    rows = [(i, "same  text" if i % 3 == 0 else f"text\t{i % 500}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(21)
    assert _copies(docs, fan_in=fan_in) == reference.equal_texts(rows)


def _manifest(docs):
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = checked_manifest(docs, ["doc_id", "source", "text"], {"text": lower})
    return Counter(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()))


def _lower_third(row):
    return row[2].lower() if row[2] and row[0] is not None and row[0] % 3 == 0 else row[2]


def test_manifest_matches_plain_hashing(spark):
    """One source spans several blocks, others have one row, sixteen or a few more."""
    sizes = {"large": 4500, None: 17, "": 1, "é": 16, "z": 257, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i * 7 % 10_007, source, f"Text {i % 50}") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "z", "No id"), (None, "z", "no id either"), (5, "z", None), (14, "z", "Text 2"), (14, "z", "Text 2")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, root string, at int").repartition(7)
    assert _manifest(docs) == reference.manifest(rows, _lower_third)


@pytest.mark.parametrize("n", [1, 2, 17])
def test_manifest_of_one_source(spark, n):
    rows = [(i, "s", f"T{i}") for i in range(n)]
    assert _manifest(spark.createDataFrame(rows, "doc_id long, source string, text string")) == reference.manifest(rows, _lower_third)


def test_hashes_equal_the_library():
    rng = np.random.default_rng(0)
    data = np.r_[rng.integers(0, 256, 5000), np.zeros(8)].astype(np.uint8)
    lengths = np.r_[np.arange(64), rng.integers(0, 40, 1000)]
    starts = rng.integers(0, 5000 - lengths)
    assert xxhash64(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]


def test_equal_pieces_have_one_slot(monkeypatch):
    rng = np.random.default_rng(1)
    data = np.r_[rng.integers(0, 2, 3000), np.zeros(8)].astype(np.uint8)
    starts, lengths = rng.integers(0, 2900, 4000), rng.integers(1, 70, 4000)
    pieces = [data[a : a + n].tobytes() for a, n in zip(starts, lengths, strict=True)]
    # With hashes of three bits nearly all pieces collide, so only their bytes tell them apart.
    for key in (xxhash64, lambda *a: xxhash64(*a) & np.uint64(7)):
        monkeypatch.setattr("chargepulse.llm.resampling.xxhash64", key)
        slot, owner = interned(data, starts, lengths)
        assert len(set(slot.tolist())) == len(set(pieces)) == len(set(zip(slot.tolist(), pieces, strict=True)))
        assert all(pieces[owner[s]] == p for s, p in zip(slot, pieces, strict=True))


@pytest.mark.parametrize("most", [1, 3])
def test_resampling_matches_plain_counting(spark, odd_docs, odd_rows, small_dir, most):
    docs, target = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [r.text for r in target.collect()]
    some = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    for table, rows, least in ((docs, some, 20), (odd_docs, odd_rows, 2)):
        found = resampled(table, target.select("text"), percent=30, least_words=least, features=Features(most, 1000))
        assert Counter(map(tuple, found.collect())) == reference.resampled(rows, texts, 30, least, 2024, most, 1000)


def test_numbers_follow_the_order(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 > 0, null, id % 7) AS g", "hash(id) AS x").repartition(9)
    seen = {}
    for r in sorted(numbered(rows, "g", [F.desc("x")]).collect(), key=lambda r: -r.x):
        assert r["at"] == seen.get(r.g, 0)
        seen[r.g] = r["at"] + 1
    assert seen == {r.g: r["of"] for r in numbered(rows, "g", [F.desc("x")]).collect()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert exact_copies(docs).collect() == checked_manifest(docs, ["text"], {}).collect() == resampled(docs, docs.select("text")).collect() == []
