"""Corpus jobs over the tables below one data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.llm.exact_copies import exact_copies
from chargepulse.llm.labelled import labelled_sample
from chargepulse.llm.license_scan import found_licenses
from chargepulse.llm.manifest import checked_manifest
from chargepulse.llm.mixing import mixed_sample
from chargepulse.llm.near_duplicates import near_duplicate_groups
from chargepulse.llm.neighbours import nearest_neighbours
from chargepulse.llm.packing import packed_sequences
from chargepulse.llm.pieces import encode_documents
from chargepulse.llm.quality_model import QualityModel, fit_quality_model
from chargepulse.llm.quality_rules import fit_quality_rules
from chargepulse.llm.resampling import resampled
from chargepulse.llm.toxicity import ToxicityModel, fit_toxicity
from chargepulse.llm.url_filter import judged_urls
from chargepulse.session import filtered_before_joins, materialize
from chargepulse.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

#: The longest rule that fits an address decides.
HOST_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

#: Shares of tokens; values that are not named share the rest.
MIX = {
    "source": {"src0": 0.1} | {f"src{i}": 0.047 for i in range(1, 20)},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {"table": 0.02, "legal": 0.05},
}


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def topic(text: str = "text") -> Column:
    """What kind of text it is: rows of a table, text with legal notices, or prose."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), "table").when(F.col(text).rlike("[Ll]icensed? "), "legal").otherwise("prose")


def bucket(id_col: str, n: int) -> Column:
    """A stable fold of a row: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col(id_col).cast("string")) % n


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Trained on labelled documents outside the fold that is held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(bucket("doc_id", 3) != 1)
    return fit_quality_model(docs, labelled_sample(docs, labels, "quality"))


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Trained on labelled documents outside the fold that is held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(bucket("doc_id", 5) != 0)
    return fit_toxicity(labelled_sample(docs, labels, "toxic"))


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and likeness to documents that are labelled good.

    A large share of all ids may be labelled, so they are never sent to every executor:
    both sides are sorted, whatever their size, and the texts that match are written once.
    Most other texts are left out before the sort, so they are not shuffled.
    """
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    with filtered_before_joins(spark):
        trusted = materialize(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi").select("text"), "trusted-texts")
    return fit_quality_rules(docs, trusted).score(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of nearly equal ones that it belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2,048."""
    return packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page lets it into the corpus."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages, HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return found_licenses(read_table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return _predicted(quality_model(docs, data_dir).score(docs), bucket("doc_id", 3) == 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _predicted(toxicity_model(docs, data_dir).score(docs), bucket("doc_id", 5) == 0)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus, drawn to the target shares of ``MIX``."""
    docs = read_table(spark, data_dir, "documents").withColumn("topic", topic())
    return mixed_sample(docs, MIX).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "weight")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents up to one root, checked with a fifth of the texts in lower case."""
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    received = F.when(bucket("doc_id", 5) == 0, lower).otherwise(F.col("text"))
    return checked_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": received})


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark").select("text"))
