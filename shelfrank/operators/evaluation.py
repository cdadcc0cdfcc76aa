"""Holdout and cross-validated evaluation of relevance models.

The fold-score table ``(fold, rows, rmse)`` is the intermediate form: the
cross-validated score is its mean and population deviation, and the paired
t-test compares two such tables fold by fold.  The fits of an evaluation are
independent, so all of them, for any number of candidates, run together.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators.splits import fold_of, holdout_flag
from shelfrank.operators.tree_models import LABEL, PREDICTION, Trees, fit_errors, fit_trees

FOLD_SCORES = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def rmse(predictions: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> float:
    value = predictions.agg(
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]
    return float(value) if value is not None else float("nan")


def with_split(matrix: DataFrame, seed: int = 42, share: float = 0.2) -> DataFrame:
    """Add ``holdout`` (bool) to the graded rows of a feature matrix."""
    return matrix.withColumn("holdout", holdout_flag(F.col("id"), seed, share))


def with_folds(matrix: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    return matrix.withColumn("fold", fold_of(F.col("id"), seed, k))


def fit_holdout(estimator, graded: DataFrame, seed: int = 42):
    """Fit on the 'fit' part; returns (model, holdout predictions, fit seconds)."""
    split = with_split(graded, seed)
    fit_part = split.where(~F.col("holdout"))
    started = time.perf_counter()
    model = estimator.fit(fit_part)
    seconds = time.perf_counter() - started
    predictions = model.transform(split.where(F.col("holdout")))
    return model, predictions, seconds


@dataclass(frozen=True)
class Scores:
    """Errors of one candidate: on the holdout part, and (fold, rows, RMSE) of each fold."""
    rmse_split: float | None
    folds: list[tuple[int, int, float | None]]
    seconds: float        # of the holdout fit, or of all folds without one

    @property
    def mean(self) -> float:
        return sum(value for _, _, value in self.folds) / len(self.folds)

    @property
    def deviation(self) -> float:
        return math.sqrt(sum((value - self.mean) ** 2 for _, _, value in self.folds) / len(self.folds))


def score_candidates(frames: list[DataFrame], candidates: list[tuple[int, Trees]], seed: int = 42,
                     k: int = 5, holdout: bool = True) -> list[Scores]:
    """Scores of each (frame, estimator); all their fits run together.

    Folds cover all rows of a frame, the holdout part included.
    """
    parts = ([("_fit_part", ~F.col("holdout"))] if holdout else []) + \
        [(f"_not_fold_{f}", F.col("fold") != f) for f in range(k)]
    counted = [with_folds(with_split(frame, seed), seed, k)
               .select("*", *[used.cast("int").alias(name) for name, used in parts]) for frame in frames]
    fits = [estimator.task(part, frame) for frame, estimator in candidates for part, _ in parts]
    errors = fit_errors(counted, fits)
    out = []
    for first in range(0, len(errors), len(parts)):
        own = errors[first:first + len(parts)]
        folds = [(f, n, value) for f, (n, value, _) in enumerate(own[-k:])]
        out.append(Scores(own[0][1] if holdout else None, folds,
                          own[0][2] if holdout else sum(seconds for *_, seconds in own)))
    return out


def fold_scores(make_estimator, graded: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """One row per fold: its size and the RMSE of a model fitted on the others.

    ``make_estimator()`` returns the boosted trees or forest to fit.
    """
    scores, = score_candidates([graded], [(0, make_estimator())], seed, k, holdout=False)
    return graded.sparkSession.createDataFrame(scores.folds, FOLD_SCORES)


def out_of_fold_predictions(estimator: Trees, graded: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """Add ``fold`` and ``prediction``, by a model fitted on the other folds, to every graded row.

    The k models are fitted together.  A row whose fold holds all graded rows
    cannot be predicted: ValueError.
    """
    parts = {f: f"_not_fold_{f}" for f in range(k)}
    folded = with_folds(graded.where(F.col(LABEL).isNotNull()), seed, k)
    counted = folded.select("*", *[(F.col("fold") != f).cast("int").alias(name) for f, name in parts.items()])
    models = fit_trees([counted], [estimator.task(name) for name in parts.values()])
    scored = [model.transform(folded.where(F.col("fold") == f)) for f, model in enumerate(models)]
    return reduce(DataFrame.unionByName, scored)


def evaluate_model(name: str, make_estimator, graded: DataFrame, seed: int = 42,
                   k: int = 5) -> dict:
    """Holdout RMSE and fit time; k-fold RMSE over the fitting part only."""
    fit_part = with_split(graded, seed).where(~F.col("holdout")).drop("holdout")
    whole, fitted = score_candidates([graded, fit_part], [(0, make_estimator()), (1, make_estimator())], seed, k)
    return {"model": name, "rmse_split": whole.rmse_split, "train_time_s": whole.seconds,
            "rmse_cv": fitted.mean, "rmse_std": fitted.deviation}


def mean_predictor_rmse(graded: DataFrame, seed: int = 42) -> float:
    """RMSE on the holdout part of always predicting the fit-part mean."""
    split = with_split(graded, seed)
    mean = split.where(~F.col("holdout")).agg(F.avg(LABEL)).first()[0]
    return rmse(split.where(F.col("holdout")).withColumn(PREDICTION, F.lit(mean)))


def student_t_two_sided(t: float, dof: int) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    Closed forms of the t distribution for integer degrees of freedom
    (Abramowitz and Stegun 26.7.3-26.7.4), exact for any ``dof``.
    """
    theta = math.atan(abs(t) / math.sqrt(dof))
    if dof == 1:
        a = 2.0 * theta / math.pi
    elif dof % 2 == 1:
        term = math.cos(theta)
        s = term
        for j in range(1, (dof - 3) // 2 + 1):
            term *= (2 * j) / (2 * j + 1) * math.cos(theta) ** 2
            s += term
        a = 2.0 / math.pi * (theta + math.sin(theta) * s)
    else:
        s, term = 1.0, 1.0
        for j in range(1, (dof - 2) // 2 + 1):
            term *= (2 * j - 1) / (2 * j) * math.cos(theta) ** 2
            s += term
        a = math.sin(theta) * s
    return min(max(1.0 - a, 0.0), 1.0)


def paired_ttest(first: DataFrame, second: DataFrame) -> DataFrame:
    """Paired t-test of fold RMSE, ``first`` minus ``second``, joined on fold."""
    spark = first.sparkSession
    diffs = (first.select("fold", F.col("rmse").alias("a"))
             .join(second.select("fold", F.col("rmse").alias("b")), "fold")
             .select((F.col("a") - F.col("b")).alias("diff")))
    row = diffs.agg(F.count("diff").alias("n"), F.avg("diff").alias("m"),
                    F.stddev_samp("diff").alias("s")).first()
    n, mean, sd = int(row["n"]), row["m"], row["s"]
    if n < 2 or sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
        t_stat, p_value = None, None
    else:
        t_stat = float(mean) / (float(sd) / math.sqrt(n))
        p_value = student_t_two_sided(t_stat, n - 1)
    schema = T.StructType([
        T.StructField("mean_diff", T.DoubleType()), T.StructField("t_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()), T.StructField("significant", T.BooleanType()),
    ])
    significant = p_value is not None and p_value < 0.05
    return spark.createDataFrame(
        [(float(mean) if mean is not None else None, t_stat, p_value, significant)], schema)

