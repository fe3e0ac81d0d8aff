import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargepulse.llm import jobs
from chargepulse.llm.components import connected_components
from chargepulse.llm.jobs import HOST_RULES, bucket
from chargepulse.llm.labelled import labelled_sample
from chargepulse.llm.mixing import mixed_sample, rake
from chargepulse.llm.neighbours import nearest_neighbours
from chargepulse.llm.quality_model import fit_quality_model
from chargepulse.llm.toxicity import fit_toxicity
from chargepulse.llm.url_filter import judged_urls
from tests.llm import reference

URLS = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?x=/es/", "http://example.com", "http://a.net/es/?q", "http://a.net/ES/", "x://net/fr/#a", "http://notexample.com/en/",
        "http://b.org/a\nb", "https://m.casino-win.example.org/x", "https://casinos.example.org/", "http://adult-education.org/", "http://adult.org/", "http://a.org/cart/x/checkout"]


def test_host_rules_match_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS[3:5])], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judged_urls(pages, HOST_RULES).collect()}
    assert len(found) == len(URLS) + 2
    for i, url in enumerate(URLS + URLS[3:5]):
        host, path, rule, verdict = reference.judged(url, HOST_RULES)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        if rule:
            assert found[i].verdict == verdict
    assert [found[i].verdict for i in range(9, 15)] == ["allow", "block", "allow", "allow", "block", "block"]
    assert judged_urls(pages.limit(0), HOST_RULES).collect() == []


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 201)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90, 200: 200, 201: 200}


def exact_neighbours(rows, queries, most):
    fine = {i: v for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in fine:
        if queries(q):
            near = sorted((-float(np.dot(np.float64(fine[q]), np.float64(v))), i) for i, v in fine.items() if i != q)[:most]
            out[q] = [i for _, i in near]
    return out


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=16))]) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, [None] * 16), (None, rows[1][1]), rows[0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = exact_neighbours(rows, lambda q: q % 20 == 0, 20)
    assert found.keys() == want.keys() and {len(v) for v in found.values()} == {20}
    assert np.mean([len({*found[q]} & {*want[q]}) / 20 for q in want]) > 0.9
    assert found[1000] == want[1000]


@pytest.mark.parametrize("spread", [0, 1])
def test_neighbours_among_many_vectors_without_clusters(spark, spread):
    """With a spread the lengths differ by a factor of a hundred and more."""
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(12_000, 64)) * np.exp(spread * rng.normal(size=(12_000, 1)))).astype(np.float32)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>").repartition(8)
    found = nearest_neighbours(table, F.col("vec_id") % 40 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    assert len(found) == 300
    near = x[found.index] @ x.T
    near[np.arange(300), found.index] = -np.inf
    assert np.mean([len(f & {*np.argsort(-n)[:20]}) / 20 for f, n in zip(found, near, strict=True)]) > 0.9


def test_neighbours_of_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (3, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 3, 1.0), (0, 2, 20, 0.0), (20, 1, 3, 2.0), (20, 2, 0, 0.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def held_out_accuracy(scores, labels, label, fold):
    rows = scores.join(labels.filter(fold), "doc_id").filter(F.col(label).isNotNull())
    return rows.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_classifiers_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = bucket("doc_id", 3) == 1
    model = fit_quality_model(docs, labelled_sample(docs, labels.filter(~fold), "quality"))
    assert held_out_accuracy(model.score(docs), labels, "quality", fold) > 0.97
    fold = bucket("doc_id", 5) == 0
    model = fit_toxicity(labelled_sample(docs, labels.filter(~fold), "toxic"))
    assert held_out_accuracy(model.score(docs), labels, "toxic", fold) > 0.97


def test_long_clean_documents_are_not_toxic(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = bucket("doc_id", 5) == 0
    model = fit_toxicity(labelled_sample(docs, labels.filter(~fold), "toxic"))
    clean = [r.text for r in docs.join(labels.filter(fold & (F.col("toxic") == 0)), "doc_id").select("text").collect()]
    rng, long = np.random.default_rng(0), []
    for i in range(100):
        words = []
        while len(words) < 20_000:
            words += clean[rng.integers(len(clean))].split()
        long.append((i, " ".join(words)))
    scores = model.score(spark.createDataFrame(long, "doc_id long, text string"))
    assert scores.filter("score >= 0.5").count() <= 3


def test_classifiers_on_odd_rows(spark, odd_docs, odd_rows):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 120)] + [(None, 1), (4, None)], "doc_id long, toxic int")
    for sample in (labelled_sample(odd_docs, labels, "toxic"), labelled_sample(odd_docs, labels.limit(0), "toxic")):
        for model in (fit_toxicity(sample), fit_quality_model(odd_docs, sample)):
            scores = model.score(odd_docs).collect()
            assert len(scores) == len(odd_rows) and all(0 <= r.score <= 1 for r in scores)
            assert model.score(odd_docs.limit(0)).collect() == []


def test_raking_meets_all_marginals():
    tokens = np.array([10.0, 200, 30, 4, 50, 600])
    codes = np.array([[0, 0, 0, 1, 1, 1], [0, 1, 2, 0, 1, 2]])
    shares = [np.array([0.7, 0.3]), np.array([0.2, 0.2, 0.6])]
    weight = rake(tokens, codes, shares)
    for code, share in zip(codes, shares, strict=True):
        assert np.allclose(np.bincount(code, weight), share)


def test_mixing_meets_targets(spark, odd_docs):
    docs = spark.range(40_000).selectExpr("id doc_id", "repeat('w ', 1 + id % 9) text", "if(id % 3 = 0, 'big', concat('s', id % 7)) source",
                                          "if(id % 11 < 6, 'en', if(id % 11 = 9, null, 'de')) lang", "5 weight")
    targets = {"source": {"big": 0.1, "s1": 0.2}, "lang": {"en": 0.5}}
    out = mixed_sample(docs, targets, keep=0.3)
    total = docs.selectExpr("sum(length(text) / 2)").first()[0]
    got = out.agg(F.sum("n_tokens"), *(F.sum(F.when(F.col(c) == v, F.col("n_tokens"))) for c, v in (("source", "big"), ("source", "s1"), ("lang", "en")))).first()
    assert abs(got[0] / total - 0.3) < 0.02
    assert np.allclose([got[1] / got[0], got[2] / got[0], got[3] / got[0]], [0.1, 0.2, 0.5], atol=0.03)
    assert sorted(out.collect()) == sorted(mixed_sample(docs.repartition(5), targets, keep=0.3).collect())
    assert mixed_sample(odd_docs, {"score": {"none of these": 0.5}}, keep=1.0).count() == odd_docs.filter(F.regexp_count("text", F.lit(r"\S+")) > 0).count()
    assert mixed_sample(docs.limit(0), targets).collect() == []


def test_trusted_texts_are_joined_once(spark, tmp_path, monkeypatch):
    """Counting and scoring read the joined texts from a table, so no pass shuffles them again."""
    spark.createDataFrame([(i, f"a made-up text {i}") for i in range(40)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []

    def fit(docs, trusted, learn=jobs.fit_quality_rules):
        seen.append(trusted)
        return learn(docs, trusted)

    monkeypatch.setattr(jobs, "fit_quality_rules", fit)
    assert jobs.rule_based_quality(spark, str(tmp_path)).count() == 40
    assert seen[0].count() == 20
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_texts_that_are_not_trusted_are_left_out_before_the_shuffle(spark, tmp_path, monkeypatch):
    """The made-up texts without a good label are dropped where they are read, and the settings for it are restored."""
    spark.createDataFrame([(i, f"a made-up text {i}") for i in range(40)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(30)] + [(1, 1), (3, 0), (None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    plans, texts, before = [], [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def write(df, name, materialize=jobs.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        out = materialize(df, name)
        texts.extend(r.text for r in out.collect())
        return out

    monkeypatch.setattr(jobs, "materialize", write)
    assert jobs.rule_based_quality(spark, str(tmp_path)).count() == 40
    shuffled = plans[0][plans[0].index("Exchange") :]
    assert "might_contain" in shuffled[: shuffled.index("text#", shuffled.index("FileScan"))]
    assert sorted(texts) == sorted(f"a made-up text {i}" for i in range(1, 30, 2))
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
