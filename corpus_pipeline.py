"""Cleaning a document corpus for training, stage by stage.

Each stage reads what the one before has kept, applies one operator of
``chargepulse.llm`` to all of it and returns the documents that stay.  The last one
returns their token ids.  Every result is written to the shared work folder and read
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.llm import jobs
from chargepulse.llm.mixing import mixed_sample
from chargepulse.llm.near_duplicates import near_duplicate_groups
from chargepulse.llm.pieces import encode_documents
from chargepulse.session import materialize
from chargepulse.sources.tables import read_table


#: All columns but id and text, as one, so that their names never clash with those of an operator.
OTHERS = "other columns"
#: The share of all tokens that the mixing stage draws.
KEPT_TOKENS = 0.5


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias(OTHERS))


def _wide(narrow: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return narrow.select(*(c if c in ("doc_id", "text") else F.col(OTHERS)[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic; null and empty texts stay, as do repeated rows."""
    scored = jobs.toxicity_model(docs, sf_dir).score(_narrow(docs), keep=("doc_id", "text", OTHERS))
    return _wide(scored.filter("score < 0.5"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model calls good; null and empty texts are judged like any other."""
    scored = jobs.quality_model(docs, sf_dir).score(_narrow(docs), keep=("doc_id", "text", OTHERS))
    return _wide(scored.filter("score >= 0.5"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of nearly equal documents the one with the smallest id; rows without id come last.

    Rows that share an id but not a text are documents of their own.  Of rows that repeat
    both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"))
    keyed = _narrow(docs).withColumn("key", key)
    groups = near_duplicate_groups(keyed, id_col="key").groupBy("key").agg(F.min("component_id").alias("stays"), F.count("*").alias("n"))
    groups = materialize(groups.filter("stays <> key OR n > 1"), "copies")
    once = keyed.join(groups, "key", "left_anti")
    repeated = keyed.join(groups.filter("stays = key"), "key", "left_semi").dropDuplicates(["key"])
    return _wide(once.union(repeated), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half of the tokens, drawn to the target shares of sources, languages and topics.

    Documents without a word are left out; repeated rows are drawn or left together.
    """
    targets = _narrow(docs).withColumns({"source": F.col(OTHERS)["source"], "lang": F.col(OTHERS)["lang"], "topic": jobs.topic()})
    return _wide(mixed_sample(targets, jobs.MIX, KEPT_TOKENS), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row, and whether decoding them gives its text back; a null text is empty."""
    encoded = encode_documents(docs.withColumn("id", F.struct("doc_id", "text")), jobs.tokenizer_file(jobs.PIECE_MODEL), id_col="id")
    return encoded.select("id.doc_id", "n_tokens", "ids", (F.col("decoded") == F.coalesce("id.text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
