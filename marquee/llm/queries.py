"""Corpus jobs over a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_model, fingerprints, lexical_search, line_dedup, manifest, mixing, near_copies, packing, personal_data,
    repeated_passages, toxicity, url_filter, vector_search,
)
from marquee.sources.tables import read_table

#: The labels of a document that the toxicity chain predicts, in its order.
LABEL_CATEGORIES = ("low_quality", "toxic")
#: Target shares of the tokens: prose by language, and what the labels call low quality.
DOMAIN_WEIGHTS = {"en": 0.55, "fr": 0.14, "de": 0.14, "es": 0.12, "low_quality": 0.05}


def label_categories(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and the toxicity verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, label_categories(read_table(spark, data_dir, "labels")), LABEL_CATEGORIES)
    return toxicity.score_toxicity(docs, chain, LABEL_CATEGORIES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every 20th vector."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-model and word-frequency log probabilities of every document."""
    return byte_model.score_texts(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text; every 50th document is searched for among all."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"), lambda doc_id: doc_id % 50 == 0)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, or low quality."""
    known = labels.where("quality is not null").select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id")
    return known.select("doc_id", F.when(F.col("quality") == 1, F.col("lang")).otherwise("low_quality").alias("domain"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain shares, rate and copies of every document under the target weights."""
    docs = read_table(spark, data_dir, "documents")
    domains = labelled_domains(docs, read_table(spark, data_dir, "labels"))
    return mixing.mix(docs, domains, DOMAIN_WEIGHTS).drop("text_hash")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_selector(docs))
    count = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long")
    every = F.array_sort(F.concat("strict", "selected"))
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
                        F.sha2(personal_data.span_list(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.span_list(every).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are removed."""
    return repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents")).drop("text_hash")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof of membership, tried on a copy of the table that was tampered with.

    In the copy, half of the documents (by a checksum of their id) have lost their line breaks.
    """
    docs = read_table(spark, data_dir, "documents")
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", manifest.row_digest(*before, F.col("text")).alias("leaf"),
                         manifest.row_digest(*before, received).alias("received"))
    proofs = manifest.manifest(leaves).withColumn("folded_root", manifest.folded(F.col("received"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once lines of earlier documents are dropped."""
    kept = line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
