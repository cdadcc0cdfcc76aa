"""Corpus jobs over a folder of Parquet tables: ``documents``, ``benchmark``, ``labels``, ``pages``.

Each job takes the session and the folder, runs one operator over the whole
table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (decontamination, language_id, mixing, personal_data, quality,
                           repeated_passages, resampling, simhash, token_files, toxicity, web_archives)
from shelfrank.llm.samples import held_out
from shelfrank.llm.scratch import Scratch

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id, item_id, containment``."""
    return decontamination.contaminated_pairs(read(spark, data_dir, "documents"),
                                              read(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def write_and_read_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write texts as compressed token ids and read each document's place and checksum back.

    The folder of tokenizers defaults to the one that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = Scratch(docs.sparkSession).path("tokens")
    token_files.write_tokens(docs, path, os.path.join(folder, TOKENIZER))
    return token_files.read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token dataset of all documents."""
    return write_and_read_tokens(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.identify(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain that each labelled document belongs to."""
    return read(spark, data_dir, "labels").select("doc_id", mixing.domain_of().alias("domain"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected domains and the rate at which it enters the training mixture."""
    rates = mixing.mixture(read(spark, data_dir, "documents"), labelled_domains(spark, data_dir))
    shares = [F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(mixing.TARGETS)]
    return rates.select("doc_id", "n_tokens", *shares, "rate", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in each document."""
    rows = personal_data.personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(F.filter("seeds", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return rows.select(
        "doc_id", *counts,
        F.sha2(personal_data.listed(F.col("seeds")).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.array_sort(F.concat("seeds", "found"))).alias("spans"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = repeated_passages.without_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def _scored(spark: SparkSession, data_dir: str, operator, threshold: float) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out ones."""
    docs = read(spark, data_dir, "documents")
    model = operator.fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    return operator.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled documents."""
    return _scored(spark, data_dir, toxicity, 0.7)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, learned from the labelled documents."""
    return _scored(spark, data_dir, quality, 0.5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read back what is stored for each of them."""
    path = Scratch(spark).path("archives")
    web_archives.write_archives(read(spark, data_dir, "pages"), path)
    fields = F.col("fields")
    return web_archives.read_archives(spark, path, payloads=False).select(
        fields["page-id"].cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each document for a corpus like the benchmark, and the tenth drawn by it."""
    return resampling.ranked(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
