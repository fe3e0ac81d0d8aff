from pyspark.sql import functions as F

import corpus_pipeline
from chargepulse.llm import jobs


def test_pipeline_keeps_good_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, mid_dir)
        assert kept.columns == docs.columns
        wanted = labels.filter("quality = 1 AND toxic = 0")
        assert kept.join(wanted, "doc_id").count() > 0.97 * docs.join(wanted, "doc_id").count(), name


def test_odd_rows_pass_all_stages(spark, odd_docs, small_dir):
    """Further columns are named like results of the stages."""
    clashing = {n: F.lit(7) for n in ("score", "n_words", "n_tokens", "probability", "weight", "topic", "component_id", "key", "n")}
    docs = odd_docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("src0"), "n_chars": F.length("text"), **clashing})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns and out.count() == out.filter("score = 7 AND n_tokens = 7 AND topic = 7 AND key = 7").count()
    assert corpus_pipeline.encode(spark, docs, small_dir).count() == docs.count()


def test_one_document_of_each_group_stays(spark, odd_docs, odd_rows, small_dir):
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, odd_docs, small_dir).collect()]
    texts = {(i, t) for i, t in odd_rows}
    assert len(kept) == len(set(kept)) and set(kept) <= texts
    assert {t for i, t in kept if i == 3} == {"another text for a known id", odd_rows[3][1]} and (None, "a text without an id") in kept


def test_mixing_stage_returns_the_target_shares(spark, small_dir):
    docs = spark.range(60_000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'src0', concat('src', 1 + least(18, id % 23))) source",
        "element_at(array('en', 'en', 'en', 'de', 'fr', 'es', 'it'), cast(1 + pmod(hash(id), 7) as int)) lang",
        "concat(repeat('w ', 20), case pmod(hash(id, 1), 12) when 0 then 'a | b' when 1 then 'licensed to x' else 'a b c' end) text",
    )
    kept = corpus_pipeline.mix_sources(spark, docs, small_dir).withColumn("topic", jobs.topic()).withColumn("n", F.size(F.split("text", " ")))
    total = kept.agg(F.sum("n")).first()[0]
    for column, targets in jobs.MIX.items():
        shares = {r[0]: r.n / total for r in kept.groupBy(column).agg(F.sum("n").alias("n")).collect()}
        assert all(abs(shares[value] - share) < 0.015 for value, share in targets.items()), (column, shares)


def test_one_rare_document_hardly_changes_the_mix(spark, small_dir):
    docs = spark.range(20_000).selectExpr("id doc_id", "repeat('w ', 30) text", "concat('src', id % 25) source", "element_at(array('en', 'de', 'fr', 'es'), cast(1 + id % 4 as int)) lang")
    rare = spark.createDataFrame([(-1, "a | b", "src3", "it")], docs.schema)
    without, with_it = (corpus_pipeline.mix_sources(spark, d, small_dir).count() for d in (docs, docs.union(rare)))
    assert abs(without - 10_000) < 300 and abs(with_it - without) < 100


def test_pipeline_runs_from_end_to_end(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "ids", "lossless"]
    assert 0 < out.filter("lossless").count() == out.count()
