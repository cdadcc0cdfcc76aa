"""Order and errors of predictions for pairs that the model was not fitted on."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import models as M
from shelfrank.operators.evaluation import fold_scores, out_of_fold_predictions
from shelfrank.operators.ranking import error_breakdown, ranking_quality


def test_ranking_equals_brute_force_with_a_frequent_query(spark):
    draw = random.Random(4)
    rows = [(i, "often" if i % 3 else f"q{i % 50}", draw.choice([1.0, 2.0, 2.67, 3.0]), draw.choice([1.5, 2.0, 2.5]))
            for i in range(900)] + [(901, "once", 2.0, 2.0), (902, "same", 2.0, 1.0), (903, "same", 2.0, 3.0)]
    found = {r["query"]: (r["pairs"], r["ndcg"]) for r in ranking_quality(
        spark.createDataFrame(rows, "id long, query string, relevance double, prediction double")).collect()}
    queries = defaultdict(list)
    for row in rows:
        queries[row[1]].append(row)
    gain = lambda group: sum(r[2] / math.log2(place + 1) for place, r in enumerate(group, 1))
    wanted = {q: (len(g), pytest.approx(gain(sorted(g, key=lambda r: (-r[3], r[0]))) / gain(sorted(g, key=lambda r: -r[2]))))
              for q, g in queries.items() if len(g) > 1}
    assert found == wanted and found["same"] == (2, 1.0)


def test_no_pair_is_predicted_by_a_model_that_saw_it(spark):
    draw = random.Random(6)
    data = [(i, float(i % 7), 1 + (i % 7) / 4 + draw.random() / 4) for i in range(400)]
    frame = spark.createDataFrame(data, "id long, a double, relevance double")
    model = M.gradient_boosting(["a"])
    scored = out_of_fold_predictions(model, frame).toPandas().set_index("id")
    assert len(scored) == 400
    for row in fold_scores(lambda: model, frame).collect():
        own = scored[scored["fold"] == row["fold"]]
        assert len(own) == row["rows"]
        assert math.sqrt(((own["prediction"] - own["relevance"]) ** 2).mean()) == pytest.approx(row["rmse"])
    # A changed grade moves the predictions of other folds only.
    changed = frame.withColumn("relevance", F.when(F.col("id") == 5, 90.0).otherwise(F.col("relevance")))
    again = out_of_fold_predictions(model, changed).toPandas().set_index("id")
    same = scored["fold"] == scored["fold"][5]
    assert (again["prediction"][same] == scored["prediction"][same]).all()
    assert (again["prediction"][~same] != scored["prediction"][~same]).any()


def test_every_grouping_adds_up_to_the_same_errors(spark):
    rows = [(1.0, 1.5, 1, 0), (3.0, 2.0, 2, 0), (2.0, 2.5, 2, 1), (3.0, 3.0, 1, 1)]
    found = error_breakdown(spark.createDataFrame(rows, "relevance double, prediction double, n int, flag int"),
                            ["relevance", "n", "flag"]).collect()
    at = {(r["segment_by"], r["segment"]): tuple(r)[2:] for r in found}
    assert at["n", 2.0] == (2, pytest.approx(math.sqrt(1.25 / 2)), pytest.approx(-0.25)) and len(at) == 7
    for column in ("relevance", "n", "flag"):
        own = [v for (by, _), v in at.items() if by == column]
        assert sum(n for n, *_ in own) == 4
        assert sum(n * e * e for n, e, _ in own) == pytest.approx(1.5) and sum(n * m for n, _, m in own) == pytest.approx(0)
