"""Profiling, input-quality, saved-results and run-folder jobs.

Each takes a Spark session and the input folder.  Jobs whose purpose is to
leave a table behind (merged results, per-run summaries, exports, the
attribute quarantine) write it under ``out_dir`` -- by default a fresh folder
under the session's checkpoint folder -- and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import attributes as attrs
from shelfrank.operators import profile, quality, results
from shelfrank.session import scratch_path
from shelfrank.sources import run_files
from shelfrank.sources.tables import read_table, read_tables

RAW_INPUTS = ["train_pairs", "test_pairs", "product_descriptions", "product_attributes"]


def _one(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_summary(_one(spark, data_dir, "train_pairs"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_products(_one(spark, data_dir, "train_pairs"))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return attrs.top_brands(_one(spark, data_dir, "product_attributes"))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_histogram(_one(spark, data_dir, "train_pairs"))


def label_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_box_stats(_one(spark, data_dir, "train_pairs"))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["train_pairs", "test_pairs"])
    return profile.approx_dataset_summary(t["train_pairs"], t["test_pairs"])


def top_queries_approx(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    t = read_tables(spark, data_dir, ["train_pairs", "test_pairs"])
    return profile.top_queries_approx(t["train_pairs"], t["test_pairs"], k)


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, RAW_INPUTS)
    return quality.pair_coverage(t["train_pairs"], t["test_pairs"],
                                 t["product_descriptions"], t["product_attributes"])


def input_validation(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Per-input checks; unusable attribute rows go to a quarantine table."""
    t = read_tables(spark, data_dir, RAW_INPUTS)
    _, quarantined = attrs.split_quarantine(t["product_attributes"])
    out = out_dir or scratch_path(spark, "validation")
    quarantined.write.mode("overwrite").parquet(f"{out}/attribute_quarantine")
    return quality.input_validation(t)


def _history(spark, data_dir):
    return _one(spark, data_dir, "search_history")


def merge_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge saved results and write the merged table."""
    merged = results.merge_results(_history(spark, data_dir))
    out = out_dir or scratch_path(spark, "merged_results")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("rmse_cv", results.features_text())


def best_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.best_feature_set(_history(spark, data_dir))


def complexity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.complexity_curve(_history(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary record per run, written as JSON in one folder per run."""
    summary = results.run_summaries(_history(spark, data_dir))
    out = out_dir or scratch_path(spark, "run_summaries")
    summary.write.mode("overwrite").partitionBy("run_id").json(out)
    return summary


def results_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delimited text with a header, one folder per run."""
    flat = results.results_export(_history(spark, data_dir))
    out = out_dir or scratch_path(spark, "results_export")
    (flat.repartition("run_id").sortWithinPartitions("run_id", *flat.drop("run_id").columns)
     .write.mode("overwrite").partitionBy("run_id").option("header", True).csv(out))
    return flat


def feature_subsets(spark: SparkSession, data_dir: str, min_size: int = 1,
                    max_size: int = 4) -> DataFrame:
    return results.feature_subsets(_history(spark, data_dir), min_size, max_size)


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_files.run_catalog(_one(spark, data_dir, "run_files"))


def run_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_files.run_summary_load(_one(spark, data_dir, "run_files"))

