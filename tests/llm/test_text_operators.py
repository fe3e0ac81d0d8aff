import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from chargepulse.llm import near_duplicates
from chargepulse.llm.license_scan import NOTICES, found_licenses
from chargepulse.llm.near_duplicates import allocation, bands, near_duplicate_groups, signatures
from chargepulse.llm.packing import TokenEncoder, best_fit_decreasing, packed_sequences
from chargepulse.llm.pieces import PieceEncoder, encode_documents
from chargepulse.llm.quality_rules import fit_quality_rules
from chargepulse.session import BATCH_BYTES_CONF, small_batches
from tests.llm import reference

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_duplicate_groups_match_comparing_all_pairs(odd_docs, odd_rows):
    found = near_duplicate_groups(odd_docs).collect()
    assert Counter(map(tuple, found)) == reference.duplicate_groups(odd_rows)


def test_duplicate_groups_of_a_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == reference.duplicate_groups(rows)


def test_large_group_of_near_copies_makes_few_candidates(spark, monkeypatch):
    """Each text changes a different number of words, so that some copies link and others do not."""
    rng, base, made = np.random.default_rng(4), [f"w{i}" for i in range(150)], []

    def counted(*args, across=near_duplicates._across):
        made.append(across(*args).count())
        return across(*args)

    monkeypatch.setattr(near_duplicates, "_across", counted)
    rows = []
    for i in range(600):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(1, 9)):
            words[at] = f"new{i} {at}"
        rows.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    want = reference.duplicate_groups(rows)
    assert Counter(map(tuple, found.collect())) == want
    apart = sum(key == component for key, _, component in want)
    assert apart > 20 and made[0] < 3 * len(rows)


def test_texts_that_share_a_passage_make_no_pairs(spark, monkeypatch):
    """They meet in groups, but are too different to link; their sketches show this before a pair becomes a row."""
    made, limits = {}, {}

    def counted(df, name, materialize=near_duplicates.materialize):
        out = materialize(df, name)
        made[name] = made.get(name, 0) + out.count()
        limits[name] = spark.conf.get(BATCH_BYTES_CONF)
        return out

    before = spark.conf.get(BATCH_BYTES_CONF)
    monkeypatch.setattr(near_duplicates, "materialize", counted)
    monkeypatch.setattr(near_duplicates, "common_shingles", lambda *_: np.zeros(0, np.uint64))
    passage = [f"p{i}" for i in range(60)]
    rows = [(i, " ".join([*passage, *(f"own{i} {j}" for j in range(60))])) for i in range(300)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert made["near-sets"] >= len(rows) and made["lead-pairs"] < 10
    assert int(limits["lead-links"].rstrip("b")) <= 8 << 20 and spark.conf.get(BATCH_BYTES_CONF) == before


def test_small_batches(spark):
    """Python gets wide rows in batches of a few megabytes."""

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["bytes"])

    with small_batches(spark, 1 << 20):
        got = spark.range(0, 2000, 1, 1).selectExpr("repeat('abcdefgh', 500) AS text").mapInArrow(sizes, "bytes long").collect()
    assert len(got) >= 7 and max(r.bytes for r in got) < 2 << 20


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        n = int(rng.integers(4, 90))
        a = rng.integers(0, 1 << 63, n).astype(np.uint64)
        most = n // 4
        new = int(rng.integers(0, most + 1))
        lost = int(rng.integers(0, most + 1 - new))
        b = np.r_[a[lost:], rng.integers(0, 1 << 63, new).astype(np.uint64)]
        both = n - lost
        if 100 * both >= 80 * (n + new):
            common = np.sort(a[: rng.integers(0, n + 1)])
            assert not set(a) ^ set(b) or set(signatures(np.sort(a), 80, common)) & set(signatures(np.sort(b), 80, common))


def test_partners_are_at_most_one_band_away():
    edges = bands(80)
    for band in range(30):
        assert (edges[band + 1] - 1) * 100 // 80 < edges[band + 2]
        assert allocation(band, 80)[2] == (edges[band + 1] - 1) // 4 + 1


def test_statistics_match_plain_counting(odd_docs, odd_rows):
    rules = fit_quality_rules(odd_docs, odd_docs.select("text"))
    found = Counter((r.doc_id, *(r[c] for c in COLUMNS)) for r in rules.score(odd_docs).collect())
    assert found == Counter((i, *reference.text_statistics(t)) for i, t in odd_rows)


def test_rules_keep_good_text_and_drop_junk(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.filter("quality = 1"), "doc_id").select("text")
    judged = fit_quality_rules(docs, good).score(docs).filter("NOT base_failed").join(labels, "doc_id").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.98


def test_rules_keep_good_text_that_was_not_trusted(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.filter("quality = 1"), "doc_id").select("doc_id", "text")
    rules = fit_quality_rules(docs, good.filter("doc_id % 4 < 2").select("text"))
    others = rules.score(good.filter("doc_id % 4 >= 2")).filter("NOT base_failed").toPandas()
    assert len(others) > 50 and others.kept.mean() > 0.9


def test_licences_match_plain_search(odd_docs, odd_rows):
    found = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found_licenses(odd_docs).collect())
    assert found == Counter((i, *reference.phrase_places(t)) for i, t in odd_rows)


def test_changed_notices_are_found(spark):
    texts = [
        "x y licensed under the apache license version 2 0 z",
        "licensed under the new apache license version 2 0",
        "licensed under the license of apache",
    ]
    found = {r.doc_id: r for r in found_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [("apache-2.0" in found[i].labels) for i in range(3)] == [True, True, False]
    assert found[0].score == 1.0 and found[2].score == 0.0


def test_only_the_named_version_of_a_licence_is_found(spark):
    texts = {
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "under the under the under the under the under the": "",
        "Licensed under Apache License, Version 2.0": "apache,apache-2.0",
        "Released under MIT License": "mit,mit-notice",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in found_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_changed_notices_match_search_over_all_spans(spark):
    # Made-up texts: notices with words left out, put in, changed or repeated.
    rng = random.Random(5)
    texts = [None, ""]
    for _ in range(150):
        words = []
        for notice in rng.choices(list(NOTICES), k=rng.randint(1, 3)):
            for word in notice.split():
                words += rng.choices([[word], [], ["other"], [word, "the"], [word, word]], [20, 1, 1, 1, 1])[0]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in found_licenses(docs, phrases={}).collect():
        labels, score = reference.notice_labels(texts[r.doc_id], NOTICES, 0.75, 2)
        assert (r.labels, round(r.score, 9)) == (",".join(sorted(labels)), round(score, 9)), texts[r.doc_id]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_pieces_equal_the_library(odd_docs, odd_rows, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in encode_documents(odd_docs, model).collect())
    ids = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in odd_rows]
    assert found == Counter((i, len(x), np.array(x, "<u4").tobytes(), library.decode(x)) for i, x in ids)


def test_pieces_of_random_text_equal_the_library(model):
    encoder, rng = PieceEncoder(model), np.random.default_rng(5)
    letters = list(" \n\tabethinonr▁é😀12.,<>")
    for _ in range(3000):
        text = "".join(rng.choice(letters, rng.integers(1, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True), text


def test_packing_loses_nothing(odd_docs, odd_rows):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    parts = {}
    for row in packed_sequences(odd_docs, ranks, length=256).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 256 and row.ends[0] == 0 and row.ends[-1] <= 256
        for key, part, a, b in zip(row.doc_ids, row.parts, row.ends, row.ends[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault((key, part), []).append(ids[a:b].tolist())
    library = TokenEncoder(ranks)
    want = {}
    for key, text in odd_rows:
        ids = [*library.library.encode_ordinary(text or ""), library.end]
        for part in range(0, len(ids), 256):
            want.setdefault((key, part // 256), []).append(ids[part : part + 256])
    assert {k: sorted(v) for k, v in parts.items()} == {k: sorted(v) for k, v in want.items()}


def test_best_fit_is_the_tightest_place():
    lengths = np.random.default_rng(2).integers(1, 65, 400)
    left = []
    for item in np.argsort(-lengths, kind="stable"):
        fits = [r for r in left if r >= lengths[item]]
        left.remove(min(fits)) if fits else None
        left.append((min(fits) if fits else 64) - lengths[item])
    packed = best_fit_decreasing(lengths, 64)
    assert sorted(i for p in packed for i in p) == list(range(400))
    assert sorted(64 - sum(lengths[i] for i in p) for p in packed) == sorted(left)


def test_empty_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    for out in (
        near_duplicate_groups(docs),
        fit_quality_rules(docs, docs).score(docs),
        found_licenses(docs),
        encode_documents(docs, model),
        packed_sequences(docs, ranks),
    ):
        assert out.collect() == []
