"""Drift distances and means of other grades against direct computations."""

import random

import pytest

from shelfrank.operators.drift import feature_drift, query_mean_relevance


def test_drift_equals_brute_force(spark):
    draw = random.Random(2)
    rows = [(i % 3 > 0, draw.randint(-2, 3), draw.random() ** (1 + i % 3), 1.0) for i in range(900)]
    frame = spark.createDataFrame(rows, "is_train boolean, a int, b double, same double")
    found = feature_drift(frame, ["a", "b", "same"]).collect()
    for row in found:
        place = {"a": 1, "b": 2, "same": 3}[row["feature"]]
        one, two = ([round(r[place], 6) for r in rows if r[0] == kind] for kind in (True, False))
        gaps = [abs(sum(x <= v for x in one) / len(one) - sum(x <= v for x in two) / len(two)) for v in {*one, *two}]
        assert row["ks"] == pytest.approx(max(gaps)) and row["train_mean"] == pytest.approx(sum(one) / len(one))
        assert row["test_mean"] == pytest.approx(sum(two) / len(two))
    assert [r["ks"] for r in found] == sorted((r["ks"] for r in found), reverse=True) and found[-1]["ks"] == 0


def test_own_grade_never_counts(spark):
    rows = [(1, "a", 2.33), (2, "a", 1.0), (3, "a", 2.67), (4, "b", 3.0), (5, "a", None), (6, "c", None)]
    schema = "id long, q string, relevance double"
    values = lambda data: {r["id"]: tuple(r)[1:] for r in query_mean_relevance(spark.createDataFrame(data, schema)).collect()}
    found = values(rows)
    assert found[1] == (2, pytest.approx((1 + 2.67) / 2)) and found[5] == (3, pytest.approx(2.0))
    assert found[4] == (0, pytest.approx(2.0)) and found[6] == (0, pytest.approx(2.25))
    assert values([(1, "a", 1.1), *rows[1:]])[1] == found[1]
    assert values([(1, "a", 2.0)])[1] == (0, None)
