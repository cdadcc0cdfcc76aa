"""The corpus pipeline: from raw documents to a token dataset, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables.  Its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import decontamination, jobs, language_id, mixing, simhash
from shelfrank.llm.samples import held_out
from shelfrank.llm.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents mostly written in one known language."""
    return language_id.in_known_language(docs, language_id.fit(docs.where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic documents to their target shares of the tokens."""
    return mixing.mixed(docs, jobs.labelled_domains(spark, sf_dir))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids; return each one's place in the dataset."""
    return jobs.write_and_read_tokens(docs)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    last = None
    for name, stage in STAGES:
        name = name.split()[0].lower()
        docs = scratch.table(stage(spark, docs, sf_dir), name)
        if last:
            scratch.drop(last)
        last = name
    return docs
