"""Splits, nearest neighbours, the t-test and the regressors' invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import models as M
from shelfrank.operators.evaluation import (
    fit_holdout, fold_scores, mean_predictor_rmse, paired_ttest, rmse, student_t_two_sided,
)
from shelfrank.operators.splits import cv_folds, holdout_split


def test_holdout_and_folds_depend_only_on_seed_and_id(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "id")
    a = holdout_split(ids.repartition(7), 42).toPandas().sort_values("id")
    b = holdout_split(ids.repartition(3).orderBy(F.rand()), 42).toPandas().sort_values("id")
    assert a["part"].tolist() == b["part"].tolist()
    share = (a["part"] == "holdout").mean()
    assert abs(share - 0.2) < 0.01
    folds = cv_folds(ids, 42).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert all(0.9 * 4000 <= r["count"] <= 1.1 * 4000 for r in folds)
    other = holdout_split(ids, 7).toPandas().sort_values("id")
    assert other["part"].tolist() != a["part"].tolist()


def _grid_frame(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, size=(n, 2)).astype(float)
    y = 1 + (x[:, 0] + rng.random(n)) / 4
    rows = [(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, relevance double")


def test_t_distribution_critical_values():
    assert student_t_two_sided(2.776445, 4) == pytest.approx(0.05, abs=1e-6)
    assert student_t_two_sided(12.7062, 1) == pytest.approx(0.05, abs=1e-5)
    assert student_t_two_sided(0.0, 4) == pytest.approx(1.0)


def test_paired_ttest_laws(spark):
    a = spark.createDataFrame([(i, 10, 0.40 + 0.01 * i) for i in range(5)], "fold int, rows long, rmse double")
    b = spark.createDataFrame([(i, 10, 0.45 + 0.013 * i) for i in range(5)], "fold int, rows long, rmse double")
    ab, ba = paired_ttest(a, b).first(), paired_ttest(b, a).first()
    assert ab["t_stat"] == pytest.approx(-ba["t_stat"]) and ab["p_value"] == pytest.approx(ba["p_value"])
    assert 0 <= ab["p_value"] <= 1
    same = paired_ttest(a, a).first()
    assert same["t_stat"] is None and same["p_value"] is None and not same["significant"]


def test_models_beat_the_mean_predictor(spark):
    df = _grid_frame(spark, 600).cache()
    base = mean_predictor_rmse(df)
    for make in (M.gradient_boosting, M.random_forest, M.kernel_regression):
        _, pred, _ = fit_holdout(make(["a", "b"]), df)
        assert rmse(pred) < base, make.__name__
    _, pred, _ = fit_holdout(M.bagging(["a", "b"], n_estimators=3, max_iter=10), df)
    assert rmse(pred) < base
    forest_pred = fit_holdout(M.random_forest(["a", "b"]), df)[1]
    lo, hi = df.agg(F.min("relevance"), F.max("relevance")).first()
    assert forest_pred.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_fold_scores_cover_every_row_once(spark):
    df = _grid_frame(spark, 400)
    scores = fold_scores(lambda: M.gradient_boosting(["a", "b"], n_estimators=3), df).collect()
    assert sorted(r["fold"] for r in scores) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in scores) == 400
    assert all(math.isfinite(r["rmse"]) for r in scores)


def test_fitting_rows_lie_alike_however_they_came(spark):
    from shelfrank.plans.model_jobs import fitting_table
    matrix = spark.range(500).withColumn("x", F.rand(3))
    layouts = [fitting_table(matrix.repartition(n)).select("id", F.spark_partition_id()).collect() for n in (3, 7)]
    assert layouts[0] == layouts[1]


def test_places_of_fitting_rows_do_not_depend_on_their_number(spark):
    from shelfrank.plans.model_jobs import by_id
    few, many = (by_id(spark.range(n)).select("id", F.spark_partition_id().alias("part")) for n in (1000, 300_000))
    assert few.exceptAll(many).count() == 0
