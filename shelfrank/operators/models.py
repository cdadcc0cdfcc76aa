"""Regressors for relevance scores.

* boosted trees, forests, binned boosting and bagging share one learner, which
  fits any number of them at once (``tree_models``);
* kernel regression approximates the RBF kernel with random Fourier features
  (Rahimi and Recht, 2007) and fits the epsilon-insensitive loss by distributed
  gradient aggregation: every iteration is one pass whose per-partition
  partial sums are combined on the driver (a vector of D + 1 numbers);
* standard scaling uses training-row mean and population deviation.

Every model is a ``fit(df) -> fitted`` / ``fitted.transform(df)`` pair over a
DataFrame with the feature columns, the label ``relevance`` and ``id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.tree_models import LABEL, PREDICTION, Bagging, Trees


def scale_columns(df: DataFrame, cols, fit_rows: Column | None = None) -> DataFrame:
    """(x - mean) / population deviation, stats over ``fit_rows`` (all if None).

    A column with zero spread is only centered.  The statistics are one
    aggregate row, joined as literals.
    """
    source = df if fit_rows is None else df.where(fit_rows)
    stats = source.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m = stats[f"m_{c}"] or 0.0
        s = stats[f"s_{c}"] or 0.0
        centered = F.col(c).cast("double") - F.lit(m)
        out = out.withColumn(c, centered / F.lit(s) if s > 0 else centered)
    return out


def gradient_boosting(cols, **params) -> Trees:
    """Squared-loss boosted trees; 15 trees of depth 6 unless given."""
    return Trees(list(cols), {"n_estimators": 15, "max_depth": 6, **params})


def hist_gradient_boosting(cols, **params) -> Trees:
    """Boosted trees of at least 20 rows a leaf, 100 rounds, depth 6."""
    return Trees(list(cols), {"max_iter": 100, "max_depth": 6, "min_samples_leaf": 20, **params})


def random_forest(cols, **params) -> Trees:
    """Bootstrap forest, every feature tried at each split; 15 trees, depth 6."""
    return Trees(list(cols), {"n_estimators": 15, "max_depth": 6, **params}, forest=True)


#: Learners of searches and final models, by name.
LEARNERS = {
    "gradient_boosting": lambda cols, **params: gradient_boosting(
        cols, **{"n_estimators": 100, "max_depth": 7, **params}),
    "hist_gradient_boosting": hist_gradient_boosting,
    "random_forest": random_forest,
}


def learner(name: str, cols, params: dict | None = None) -> Trees:
    """An estimator by name: a boosted learner or the random forest."""
    if name not in LEARNERS:
        raise ValueError(f"unknown learner {name!r}")
    return LEARNERS[name](cols, **(params or {}))


def bagging(cols, n_estimators: int = 45, max_samples: float = 0.1, seed: int = 42,
            **member_params) -> Bagging:
    """Bagged binned boosting, the baseline learner: 100 rounds, depth 6 a member."""
    return Bagging(list(cols), n_estimators, max_samples, seed,
                   {"max_iter": 100, "min_samples_leaf": 20, **member_params})


# --- kernel regression --------------------------------------------------------

def _fourier_map(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    z = np.sqrt(2.0 / w.shape[1]) * np.cos(x @ w + b)
    return np.hstack([z, np.ones((x.shape[0], 1))])


@dataclass
class KernelModel:
    cols: list
    means: np.ndarray
    scales: np.ndarray
    w: np.ndarray
    b: np.ndarray
    coef: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        cols, means, scales, w, b, coef = (self.cols, self.means, self.scales,
                                           self.w, self.b, self.coef)

        @F.pandas_udf("double")
        def predict(*xs: pd.Series) -> pd.Series:
            x = (np.column_stack([s.to_numpy(dtype=float) for s in xs]) - means) / scales
            return pd.Series(_fourier_map(x, w, b) @ coef)

        return df.withColumn(PREDICTION, predict(*[F.col(c) for c in cols]))


@dataclass
class KernelRegression:
    """RBF-kernel epsilon-insensitive regression via random Fourier features.

    Features are standardized by the fitting rows' mean and population
    deviation; ``gamma = 1 / (n_features * variance of the standardized
    matrix)``.  The model starts from the ridge solution (one pass of
    Z'Z and Z'y partial sums) and refines it by subgradient steps on
    ``C * mean(eps-loss) + ||w||^2 / (2 n)``.
    """
    cols: list
    c: float = 1.0
    epsilon: float = 0.2
    n_components: int = 100
    iterations: int = 30
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> KernelModel:
        cols = list(self.cols)
        stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
                       F.count(F.lit(1)).alias("n")).first()
        means = np.array([stats[f"m{i}"] or 0.0 for i in range(len(cols))])
        scales = np.array([stats[f"s{i}"] or 0.0 for i in range(len(cols))])
        scales = np.where(scales > 0, scales, 1.0)
        n = stats["n"]
        # Standardized columns have variance 1 (or 0 when constant).
        var = float(np.mean([1.0 if (stats[f"s{i}"] or 0) > 0 else 0.0
                             for i in range(len(cols))])) or 1.0
        gamma = 1.0 / (len(cols) * var)
        rng = np.random.default_rng(self.seed)
        w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(len(cols), self.n_components))
        b = rng.uniform(0.0, 2.0 * np.pi, size=self.n_components)
        dim = self.n_components + 1
        frame = df.select(*[F.col(c).cast("double") for c in cols],
                          F.col(LABEL).cast("double")).persist()

        def partial_sums(fn, width):
            def run(batches):
                acc = np.zeros(width)
                for pdf in batches:
                    x = (pdf[cols].to_numpy(dtype=float) - means) / scales
                    acc += fn(_fourier_map(x, w, b), pdf[LABEL].to_numpy(dtype=float))
                yield pd.DataFrame({"v": [acc.tolist()]})
            rows = frame.mapInPandas(run, "v array<double>").collect()
            return np.sum([np.array(r["v"]) for r in rows], axis=0)

        gram = partial_sums(lambda z, y: np.concatenate([(z.T @ z).ravel(), z.T @ y]),
                            dim * dim + dim)
        ztz = gram[: dim * dim].reshape(dim, dim)
        zty = gram[dim * dim:]
        lam = 1.0 / self.c
        coef = np.linalg.solve(ztz + lam * np.eye(dim), zty)
        eps = self.epsilon
        step = 0.5
        for it in range(self.iterations):
            current = coef

            def grad(z, y, current=current):
                r = y - z @ current
                g = np.where(r > eps, -1.0, np.where(r < -eps, 1.0, 0.0))
                return np.concatenate([z.T @ g, [np.count_nonzero(g)]])

            sums = partial_sums(grad, dim + 1)
            g = self.c * sums[:dim] / max(n, 1) + current / max(n, 1)
            coef = current - step / np.sqrt(it + 1.0) * g
        frame.unpersist()
        return KernelModel(cols, means, scales, w, b, coef)


def kernel_regression(cols, **params) -> KernelRegression:
    return KernelRegression(list(cols), **params)

