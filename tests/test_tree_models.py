"""Many tree fits at once: against brute force, and alike however rows lie."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import tree_models as B


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 9, 400), rng.random(400)
    y = 1 + (a > 4) + b * (a % 2) + rng.normal(0, 0.1, 400)
    table = [(i, float(a[i]), float(b[i]), float(y[i]), int(i % 5 != 0)) for i in range(400)]
    return spark.createDataFrame(table, "id long, a double, b double, relevance double, used int")


def test_first_split_equals_brute_force():
    rng = np.random.default_rng(1)
    bins, residual = rng.integers(0, 6, (80, 2)).astype(np.uint8), rng.integers(-9, 9, 80) / 8
    tree, *_ = B.grow_branch(bins, np.ones(80, np.uint8), residual, np.array([0, 6, 12]), 1,
                            B.TreeFit(("a", "b"), "used", min_leaf=5))
    errors = {}
    for column in range(2):
        for cut in range(5):
            left = bins[:, column] <= cut
            if 5 <= left.sum() <= 75:
                errors[column, cut] = residual[left].var() * left.sum() + \
                    residual[~left].var() * (~left).sum()
    assert (tree.nodes["column"][0], tree.nodes["cut"][0]) == min(errors, key=errors.get)


def test_columns_of_few_bins_are_added_up_together():
    rng = np.random.default_rng(2)
    widths = np.array([3, 200, 5, 12, 150])
    bins = np.column_stack([rng.integers(0, w, 9000) for w in widths]).astype(np.uint8)
    columns = B._Columns(bins, np.concatenate([[0], np.cumsum(widths)]))
    assert sorted(sorted(g) for g, _ in columns.joined) == [[0], [1, 2], [3, 4]]
    node, total = rng.integers(0, 2, 9000), rng.integers(-99, 99, 9000) / 8
    found = columns.histogram(node, np.arange(9000), np.ones(9000), total, 2)
    for j, start in enumerate(columns.offsets[:-1]):
        for n, b in ((0, 0), (1, widths[j] - 1)):
            here = (node == n) & (bins[:, j] == b)
            assert found[:, n, start + b].tolist() == [here.sum(), total[here].sum()]


@pytest.mark.parametrize("forest", [False, True])
def test_same_trees_in_one_task_and_in_passes(rows, monkeypatch, forest):
    fits = [B.TreeFit(("a", "b"), "used", rounds=3, depth=4, min_leaf=3, forest=forest, rate=1.0 if forest else 0.1),
            B.TreeFit(("b",), "used", rounds=2, depth=1)]
    whole, other = B.fit_trees([rows], fits)
    errors = B.fit_errors([rows], fits)
    monkeypatch.setattr(B, "WHOLE_ROWS", 60)
    monkeypatch.setattr(B, "BRANCH_ROWS", 60)
    monkeypatch.setattr(B, "BLOCK_ROWS", 90)
    monkeypatch.setattr(B, "PASSES_PER_SAVE", 2)
    split, _ = B.fit_trees([rows.repartition(3)], fits)
    values = rows.toPandas()
    assert np.allclose(whole.predict(values), split.predict(values), atol=1e-9)
    assert len(whole.trees) == len(split.trees) == (3 if forest else 4) and whole.importances.sum() == pytest.approx(1)
    assert [e[:2] for e in B.fit_errors([rows], fits)] == [pytest.approx(e[:2]) for e in errors]
    (n, error), = B.left_out_errors([rows], fits[:1], [whole])
    rest = values[values.used == 0]
    assert n == len(rest)
    assert error == pytest.approx(np.sqrt(np.mean((rest.relevance - whole.predict(rest)) ** 2)))


def test_a_large_table_of_few_different_rows_is_added_up_first(rows, monkeypatch):
    fits = [B.TreeFit(("a",), "used", rounds=5, depth=3), B.TreeFit(("a",), "drawn", rounds=5, depth=3)]
    drawn = rows.withColumn("drawn", (F.col("id") % 3).cast("int"))
    whole, errors = B.fit_trees([drawn], fits), B.fit_errors([drawn], fits)
    monkeypatch.setattr(B, "WHOLE_ROWS", 60)
    monkeypatch.setattr(B, "BRANCH_ROWS", 60)
    monkeypatch.setattr(B, "_fit_large", None)     # no passes over the rows for nine different ones
    values = drawn.toPandas()
    for one, other in zip(whole, B.fit_trees([drawn.repartition(3)], fits)):
        assert np.array_equal(one.predict(values), other.predict(values))
    assert [e[:2] for e in B.fit_errors([drawn], fits)] == [pytest.approx(e[:2]) for e in errors]


def test_a_fit_without_rows_fails(rows):
    with pytest.raises(ValueError):
        B.fit_trees([rows.withColumn("none", F.lit(0))], [B.TreeFit(("a",), "none")])
