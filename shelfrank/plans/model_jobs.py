"""Modeling jobs: splits, single regressors, evaluation, comparison, tuning.

Every job builds the feature matrix it needs once, materializes it (a reliable
checkpoint when the session has a checkpoint folder), and lets all fits read
that narrow numeric table; no fit re-runs the text pipeline.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.text import stemmed_or_raw
from shelfrank.operators import models as M
from shelfrank.operators import ranking
from shelfrank.operators.evaluation import (
    FOLD_SCORES, Scores, evaluate_model as evaluate, fit_holdout, fold_scores, out_of_fold_predictions,
    paired_ttest as ttest, rmse, score_candidates, with_split,
)
from shelfrank.operators.matrix import feature_columns, feature_matrix
from shelfrank.operators.neighbors import knn_predict, knn_predict_approx
from shelfrank.operators.splits import cv_folds as assign_folds
from shelfrank.operators.splits import holdout_split as assign_holdout
from shelfrank.session import materialize, scratch_path
from shelfrank.sources.tables import read_tables

BASELINE = ["query_length", "common_words"]
WITH_TFIDF = ["query_length", "common_words", "tfidf_similarity"]
FITTING_PARTS = 32


def by_id(matrix: DataFrame) -> DataFrame:
    """Place the rows of a matrix by id, in the same parts whatever its size and origin.

    Sums of floats depend on the order of rows, so the same seed and data give
    the same model however the joins before it ran.
    """
    return matrix.repartition(FITTING_PARTS, "id").sortWithinPartitions("id")


def fitting_table(matrix: DataFrame) -> DataFrame:
    """Materialize a matrix and place its rows for model fitting."""
    return by_id(materialize(matrix))


def build_matrix(spark: SparkSession, data_dir: str, families, stem: bool = True,
                 graded_only: bool = True) -> DataFrame:
    """Materialized feature matrix; only graded pairs unless asked otherwise."""
    names = ["train_pairs", "test_pairs", "product_descriptions"]
    needs_attrs = any(f in ("brand_match", "material_match", "color_match") for f in families)
    if needs_attrs:
        names.append("product_attributes")
    t = read_tables(spark, data_dir, names)
    test = t["test_pairs"].where(F.lit(False)) if graded_only else t["test_pairs"]
    matrix = feature_matrix(t["train_pairs"], test, t["product_descriptions"],
                            t.get("product_attributes"), families, stem)
    return fitting_table(matrix)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42,
                  share: float = 0.2) -> DataFrame:
    train = read_tables(spark, data_dir, ["train_pairs"])["train_pairs"]
    return assign_holdout(train, seed, share)


def cv_folds(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    train = read_tables(spark, data_dir, ["train_pairs"])["train_pairs"]
    return assign_folds(train, seed, k)


def _holdout_predictions(spark, data_dir, make_estimator, families=BASELINE):
    matrix = build_matrix(spark, data_dir, families)
    _, predictions, _ = fit_holdout(make_estimator(feature_columns(families)), matrix)
    return predictions.select("id", F.col("prediction").cast("double"))


def gradient_boosting(spark, data_dir, **params):
    return _holdout_predictions(spark, data_dir,
                                lambda cols: M.gradient_boosting(cols, **params))


def random_forest(spark, data_dir, **params):
    return _holdout_predictions(spark, data_dir, lambda cols: M.random_forest(cols, **params))


def hist_gradient_boosting(spark, data_dir, **params):
    return _holdout_predictions(spark, data_dir,
                                lambda cols: M.hist_gradient_boosting(cols, **params))


def bagging(spark, data_dir, n_estimators: int = 45, **params):
    return _holdout_predictions(
        spark, data_dir, lambda cols: M.bagging(cols, n_estimators=n_estimators, **params))


def kernel_regression(spark, data_dir, **params):
    return _holdout_predictions(spark, data_dir,
                                lambda cols: M.kernel_regression(cols, **params))


def _knn(spark, data_dir, approx: bool, k: int = 5):
    matrix = build_matrix(spark, data_dir, BASELINE)
    split = with_split(matrix)
    cols = feature_columns(BASELINE)
    fit = split.where(~F.col("holdout"))
    held = split.where(F.col("holdout")).select("id", *cols)
    if approx:
        return knn_predict_approx(fit, held, cols, k)
    return knn_predict(fit, held, cols, k)


def knn_regression(spark, data_dir, k: int = 5):
    return _knn(spark, data_dir, False, k)


def knn_regression_approx(spark, data_dir, k: int = 5):
    return _knn(spark, data_dir, True, k)


def cross_validate(spark, data_dir, seed: int = 42, k: int = 5):
    """Per-fold RMSE of boosted trees (15 trees, depth 6) on baseline features."""
    matrix = build_matrix(spark, data_dir, BASELINE)
    cols = feature_columns(BASELINE)
    return fold_scores(lambda: M.gradient_boosting(cols), matrix, seed, k)


def predicted_unseen(spark: SparkSession, data_dir: str, families=BASELINE, seed: int = 42, k: int = 5) -> DataFrame:
    """The matrix of the graded pairs with each one's prediction by ``cross_validate``'s model of the other folds."""
    matrix = build_matrix(spark, data_dir, families)
    return materialize(out_of_fold_predictions(M.gradient_boosting(feature_columns(BASELINE)), matrix, seed, k))


def ranking_quality(spark, data_dir, seed: int = 42, k: int = 5):
    """How well the model orders each query's products that it was not fitted on."""
    train = read_tables(spark, data_dir, ["train_pairs"])["train_pairs"]
    queries = train.select("id", stemmed_or_raw(F.col("search_term"), True).alias("query"))
    return ranking.ranking_quality(predicted_unseen(spark, data_dir, seed=seed, k=k).join(queries, "id"))


def error_breakdown(spark, data_dir, seed: int = 42, k: int = 5):
    """Errors on unseen pairs by grade, kind of query, and whether the product has a description."""
    segments = ["query_length", "query_has_number", "query_category_match"]
    inputs = read_tables(spark, data_dir, ["train_pairs", "product_descriptions"])
    # An empty text is a missing description, as is one of white space only.
    described = inputs["product_descriptions"].where(F.col("product_description").rlike(r"(?U)\S")).select("product_uid")
    has_text = inputs["train_pairs"].select("id", "product_uid").join(
        described.distinct().withColumn("has_description", F.lit(1)), "product_uid", "left")
    scored = predicted_unseen(spark, data_dir, [*BASELINE, *segments[1:]], seed, k).join(
        has_text.select("id", F.coalesce("has_description", F.lit(0)).alias("has_description")), "id")
    return ranking.error_breakdown(scored, ["relevance", *segments, "has_description"])


EVALUATION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("rmse_split", T.DoubleType()),
    T.StructField("train_time_s", T.DoubleType()), T.StructField("rmse_cv", T.DoubleType()),
    T.StructField("rmse_std", T.DoubleType()),
])


def evaluate_model(spark, data_dir, name: str = "gradient_boosting", **params):
    matrix = build_matrix(spark, data_dir, BASELINE)
    cols = feature_columns(BASELINE)
    row = evaluate(name, lambda: M.gradient_boosting(cols, **params), matrix)
    return spark.createDataFrame([tuple(row[f.name] for f in EVALUATION_SCHEMA.fields)],
                                 EVALUATION_SCHEMA)


BASELINE_SCHEMA = "stemming boolean, rmse_split double, train_time_s double"


def baseline_run(spark, data_dir, stem_mode: str = "both", n_estimators: int = 45):
    """Bagged binned boosting on query length and word overlap per variant."""
    matrices = {stem: build_matrix(spark, data_dir, BASELINE, stem) for stem in stem_variants(stem_mode)}
    return baseline(matrices, n_estimators)


def baseline(matrices: dict[bool, DataFrame], n_estimators: int = 45) -> DataFrame:
    """The baseline's holdout error and fit time on the graded rows of each variant's matrix."""
    parts = [with_split(matrix) for matrix in matrices.values()]
    models = M.bagging(feature_columns(BASELINE), n_estimators=n_estimators) \
        .fit_each([part.where(~F.col("holdout")) for part in parts])
    rows = [(stem, rmse(model.transform(part.where(F.col("holdout")))), model.seconds)
            for stem, model, part in zip(matrices, models, parts)]
    return parts[0].sparkSession.createDataFrame(rows, BASELINE_SCHEMA)


def stem_variants(stem_mode: str) -> list[bool]:
    modes = {"stemmed": [True], "unstemmed": [False], "both": [True, False]}
    if stem_mode not in modes:
        raise ValueError(f"stem_mode must be one of {sorted(modes)}: {stem_mode!r}")
    return modes[stem_mode]


COMPARISON_MODELS = {
    "random_forest": M.random_forest,
    "gradient_boosting": M.gradient_boosting,
    "hist_gradient_boosting": M.hist_gradient_boosting,
    "kernel_regression": M.kernel_regression,
}


def compare_models(spark, data_dir, families=None):
    """Holdout RMSE and fit time of five regressors on one matrix."""
    families = families or WITH_TFIDF
    return compare(build_matrix(spark, data_dir, families), feature_columns(families))


def compare(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """Compare the five regressors on the graded rows of a matrix."""
    rows = []
    for name, make in COMPARISON_MODELS.items():
        _, predictions, seconds = fit_holdout(make(cols), matrix)
        rows.append((name, rmse(predictions), seconds))
    split = with_split(matrix)
    started = time.perf_counter()
    knn = knn_predict(split.where(~F.col("holdout")),
                      split.where(F.col("holdout")).select("id", *cols), cols, 5)
    scored = knn.join(split.select("id", "relevance"), "id")
    value = rmse(scored)
    rows.append(("knn_regression", value, time.perf_counter() - started))
    schema = "model string, rmse double, train_time_s double"
    return matrix.sparkSession.createDataFrame(rows, schema).orderBy("rmse", "model")


# --- tuning ------------------------------------------------------------------

def draw_parameters(finalist: str, n_iter: int, seed: int) -> list[dict]:
    """Seeded random draws from the finalist's search space."""
    rng = np.random.default_rng(seed)
    draws = []
    for _ in range(n_iter):
        if finalist == "hist_gradient_boosting":
            draws.append({"max_iter": float(rng.integers(50, 200)),
                          "max_depth": float(rng.integers(3, 15)),
                          "learning_rate": float(rng.uniform(0.01, 0.31)),
                          "min_samples_leaf": float(rng.integers(1, 20))})
        else:
            draws.append({"n_estimators": float(rng.integers(50, 200)),
                          "max_depth": float(rng.integers(4, 15)),
                          "min_samples_leaf": float(rng.integers(1, 10))})
    return draws


FINALISTS = ["hist_gradient_boosting", "random_forest"]


def tune(matrix: DataFrame, cols, n_iter: int = 10, seed: int = 42,
         k: int = 5) -> dict[str, tuple[dict, Scores]]:
    """Per finalist: its best parameters and their scores.

    All draws of both finalists are fitted together on the same k folds; the best
    draw is the one with the lowest mean fold RMSE.
    """
    candidates = [(name, params) for name in FINALISTS for params in draw_parameters(name, n_iter, seed)]
    scores = score_candidates([matrix], [(0, M.learner(name, cols, params)) for name, params in candidates],
                              seed, k, holdout=False)
    out = {}
    for (name, params), own in zip(candidates, scores):
        if name not in out or own.mean < out[name][1].mean:
            out[name] = params, own
    return out


TUNING_SCHEMA = T.StructType([
    T.StructField("finalist", T.StringType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("rmse_cv", T.DoubleType()), T.StructField("selected", T.BooleanType()),
])


def tuning_table(spark, tuned: dict[str, tuple[dict, Scores]]) -> DataFrame:
    winner = min(FINALISTS, key=lambda name: tuned[name][1].mean)
    rows = [(name, tuned[name][0], tuned[name][1].mean, name == winner) for name in FINALISTS]
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def tuned_finalists(spark: SparkSession, data_dir: str, n_iter: int = 10, seed: int = 42):
    """Best parameters and scores of both finalists on length, overlap and TF-IDF features."""
    return tune(build_matrix(spark, data_dir, WITH_TFIDF), feature_columns(WITH_TFIDF), n_iter, seed)


def tune_finalists(spark, data_dir, n_iter: int = 10, seed: int = 42,
                   out_dir: str | None = None):
    """Random search for both finalists; writes the best-parameters record."""
    table = tuning_table(spark, tuned_finalists(spark, data_dir, n_iter, seed))
    out = out_dir or scratch_path(spark, "tuning")
    table.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(TUNING_SCHEMA).json(out)


def paired_ttest(spark, data_dir, n_iter: int = 10, seed: int = 42):
    """t-test of the best draws' fold RMSE, boosting minus forest."""
    tuned = tuned_finalists(spark, data_dir, n_iter, seed)
    return ttest(*[spark.createDataFrame(tuned[name][1].folds, FOLD_SCORES) for name in FINALISTS])
