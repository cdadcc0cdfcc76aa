"""Profiles, top-k and rounding on small made-up grades."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.plans.experiment_jobs import clip_round
from shelfrank.sources.tables import SCHEMAS

GRADES = [1.0, 1.25, 3.0, 2.33, 2.33, 2.67, 1.0, 1.0, 2.5, 3.0, 1.33]


def _train(spark, grades, products=None):
    products = products or [i % 3 for i in range(len(grades))]
    rows = [(i, p, f"title {p} #{i}", f"q{i % 4}", g)
            for i, (p, g) in enumerate(zip(products, grades))]
    return spark.createDataFrame(rows, SCHEMAS["train_pairs"])


def test_clip_round(spark):
    values = [0.4, 2.125, 3.7, None, 2.675, 1.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(clip_round(F.col("x"))).collect()]
    expected = [None if v is None else float(np.round(np.clip(v, 1, 3), 2)) for v in values]
    assert got == expected
    assert got[:4] == [1.0, 2.12, 3.0, None]
