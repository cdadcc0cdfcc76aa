"""Experiment run folders as a table: catalog and saved summaries.

``run_files`` holds one row per file found under the experiment output folder
(run id, relative path, text body, modification time).  JSON bodies are parsed
with Spark's variant type: ``try_parse_json`` yields null for unparseable
(for example truncated) text, and ``schema_of_variant`` checks that a field
really is a string or a number before it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Files that mark a folder as an experiment run.
KNOWN_ARTIFACTS = (
    "results_summary.json", "config_used.json", "tune_best_params.json",
    "model_comparison.csv", "feature_search_results.csv",
    "feature_set_evaluation_results.csv", "logs/run.log",
)
SUMMARY_FILE = "results_summary.json"
CONFIG_FILE = "config_used.json"
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def latest_body(files: DataFrame, path: str) -> DataFrame:
    """run_id, body of the newest copy of ``path`` in each run."""
    return (files.where(F.col("path") == path).groupBy("run_id")
            .agg(F.max_by("body", F.struct("modified_at", "body")).alias("body")))


def _json_object(body: Column) -> Column:
    """The body as a variant when it parses as a JSON object, else null."""
    v = F.try_parse_json(body)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _string_field(obj: Column, path: str) -> Column:
    value = F.try_variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(obj, path, "string"))


def _number_field(obj: Column, path: str) -> Column:
    value = F.try_variant_get(obj, path, "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, path, "double"))


def run_catalog(files: DataFrame) -> DataFrame:
    """Runs holding a known artifact: has_summary and the config's command."""
    runs = (files.where(F.col("path").isin(*KNOWN_ARTIFACTS)).groupBy("run_id")
            .agg(F.max(F.col("path") == SUMMARY_FILE).alias("has_summary")))
    config = latest_body(files, CONFIG_FILE).select(
        "run_id", _string_field(_json_object(F.col("body")), "$.command").alias("command"))
    return runs.join(config, "run_id", "left").orderBy(F.desc("run_id"))


def run_summary_load(files: DataFrame) -> DataFrame:
    """Per run with a summary file: parsed flag, best model, cross-validated RMSE."""
    summary = latest_body(files, SUMMARY_FILE).withColumn("obj", _json_object(F.col("body")))
    return summary.select(
        "run_id", F.col("obj").isNotNull().alias("parsed"),
        _string_field(F.col("obj"), "$.best_model").alias("best_model"),
        _number_field(F.col("obj"), "$.metrics.rmse_cv").alias("rmse_cv"))

RUN_CATALOG_SQL = """
WITH runs AS (
  SELECT run_id, bool_or(path = 'results_summary.json') AS has_summary
  FROM run_files
  WHERE path IN ('results_summary.json', 'config_used.json', 'tune_best_params.json',
                 'model_comparison.csv', 'feature_search_results.csv',
                 'feature_set_evaluation_results.csv', 'logs/run.log')
  GROUP BY run_id),
cfg AS (
  SELECT run_id, arg_max(body, modified_at) AS body
  FROM run_files WHERE path = 'config_used.json' GROUP BY run_id)
SELECT r.run_id, r.has_summary,
       CASE WHEN json_valid(c.body) THEN
         CASE WHEN json_type(c.body) = 'OBJECT'
                   AND json_type(json_extract(c.body, '$.command')) = 'VARCHAR'
              THEN json_extract_string(c.body, '$.command') END
       END AS command
FROM runs r LEFT JOIN cfg c USING (run_id)
ORDER BY r.run_id DESC
"""

RUN_SUMMARY_LOAD_SQL = """
WITH s AS (
  SELECT run_id, arg_max(body, modified_at) AS body
  FROM run_files WHERE path = 'results_summary.json' GROUP BY run_id)
SELECT run_id,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed,
       CASE WHEN json_valid(body) THEN
         CASE WHEN json_type(body) = 'OBJECT'
                   AND json_type(json_extract(body, '$.best_model')) = 'VARCHAR'
              THEN json_extract_string(body, '$.best_model') END
       END AS best_model,
       CASE WHEN json_valid(body) THEN
         CASE WHEN json_type(body) = 'OBJECT'
                   AND json_type(json_extract(body, '$.metrics.rmse_cv'))
                       IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.metrics.rmse_cv') AS DOUBLE) END
       END AS rmse_cv
FROM s
"""
