"""Experiment jobs on a tiny made-up input folder with very small models."""

import datetime as dt

import pytest

from shelfrank.operators.matrix import FeatureSetError
from shelfrank.plans import experiment_jobs as X
from shelfrank.sources.tables import SCHEMAS

NOUNS = ["drill", "paint", "faucet", "lamp", "ladder", "hinge"]
SMALL = {"n_estimators": 3, "max_depth": 2}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up pairs: on-target queries name the product's noun and grade high.
    root = str(tmp_path_factory.mktemp("inputs"))
    train, test = [], []
    for i in range(240):
        p = i % 12
        noun = NOUNS[p % 6]
        on = i % 3 != 0
        query = f"{noun} {['red', 'steel', '12 in'][i % 3]}" if on else NOUNS[(p + 1) % 6]
        row = (i, p, f"Brand{p} {noun} steel red", query)
        if i % 4 == 0:
            test.append(row)
        else:
            train.append(row + ((2.5 if on else 1.25) + (i % 5) / 10,))
    desc = [(p, f"A {NOUNS[p % 6]} made of steel, red finish") for p in range(11)]
    attrs = [(p, "MFG Brand Name", f"Brand{p}") for p in range(12)] + \
            [(p, "Color Family", "Red") for p in range(12)]
    history = [("old", ["query_length"], 1, True, 0.5, 0.6, 0.01, 1.0, "custom", 42,
                dt.datetime(2026, 1, 1))]
    frames = {"train_pairs": train, "test_pairs": test, "product_descriptions": desc,
              "product_attributes": attrs, "search_history": history}
    for name, rows in frames.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_feature_search_appends_and_resumes(spark, folder, tmp_path):
    out = str(tmp_path / "search")
    sets = [["query_length", "common_words"], ["jaccard"]]
    first = X.feature_search(spark, folder, "custom", sets, stem_mode="stemmed",
                             model_params=SMALL, run_id="run-a", out_dir=out)
    keys = [(tuple(r["features"]), r["stemming"], r["search_mode"], r["random_seed"])
            for r in first.collect()]
    assert len(keys) == len(set(keys)) == 3  # two new sets and the untouched saved row
    appended = spark.read.parquet(f"{out}/appended")
    assert appended.count() == 2
    # A rerun of the same search finds its rows saved and evaluates nothing again.
    X.feature_search(spark, folder, "custom", sets, stem_mode="stemmed",
                     model_params=SMALL, run_id="run-a", out_dir=out)
    assert spark.read.parquet(f"{out}/appended").count() == 2


def test_unknown_family_fails_before_fitting(spark, folder, tmp_path):
    with pytest.raises(FeatureSetError):
        X.feature_sweep(spark, folder, [["query_length", "no_such_family"]],
                        model_params=SMALL, out_dir=str(tmp_path / "s"))


def test_predictions_cover_every_ungraded_pair(spark, folder, tmp_path):
    out = X.predict_unlabeled(spark, folder, model_params=SMALL, out_dir=str(tmp_path / "p"))
    rows = out.collect()
    test_ids = {r["id"] for r in spark.read.parquet(f"{folder}/test_pairs.parquet").collect()}
    assert {r["id"] for r in rows} == test_ids and len(rows) == len(test_ids)
    assert all(1 <= r["relevance"] <= 3 and round(r["relevance"], 2) == r["relevance"]
               for r in rows)


def test_scoring_with_tfidf_similarity(spark, folder):
    families = ["query_length", "tfidf_similarity"]
    model, idf = X.fit_scoring_model(spark, folder, families, True, SMALL)
    train, test, desc, attrs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in X.INPUTS)
    rows = X.score_pairs(model, test, train, desc, attrs, families, True, idf).collect()
    assert len(rows) == test.count() and all(1 <= r["relevance"] <= 3 for r in rows)


def test_add_one_benchmark_sets(spark, folder):
    rows = X.add_one_benchmark(spark, folder, "stemmed", SMALL).collect()
    assert sorted(r["num_features"] for r in rows) == [7, 8, 8, 8]
    assert all(r["features"][:7] == X.PRESETS["no_tfidf_7"] for r in rows)
    assert [r["rmse_cv"] for r in rows] == sorted(r["rmse_cv"] for r in rows)


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, folder, tmp_path, monkeypatch):
    out, settings = str(tmp_path / "run"), {"n_iter": 1, "bags": 2, "stem_mode": "stemmed"}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(X, "importances", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            X.full_relevance_run(spark, folder, out, **settings)
    first = {r["stage"]: r["path"] for r in spark.read.parquet(f"{out}/stages").collect()}
    assert list(first)[-1:] != ["results_summary"] and "feature_sets" in first
    rows = X.full_relevance_run(spark, folder, out, **settings).orderBy("position").collect()
    done = {r["stage"]: r["output"] for r in rows}
    assert {k: done[k] for k in first} == first and set(done) - set(first) == {
        "feature_importance", "predictions", "results_summary"}
    # The summary speaks of the model, feature set and errors that the run has chosen.
    summary = X.run_summary_record(spark, folder, out, **settings).first()
    sets = spark.read.parquet(done["feature_sets"]).collect()
    best = min((r for r in sets if r["features"] in list(X.PRESETS.values())), key=lambda r: r["rmse_cv"])
    assert summary["metrics"]["rmse_cv"] == best["rmse_cv"]
    assert (summary["metrics"]["rmse_split"], summary["best_feature_set"]) in [
        (r["rmse_split"], r["features"]) for r in sets if r["rmse_cv"] == best["rmse_cv"]]
    tuned = spark.read.parquet(done["tuning"]).where("selected").first()
    assert (summary["best_model"], summary["model_params"]) == (tuned["finalist"], tuned["best_params"])
    assert {k: v for k, v in done.items() if k != "results_summary"} == summary["artifacts"]
    tests = spark.read.parquet(f"{folder}/test_pairs.parquet")
    assert spark.read.parquet(done["predictions"]).join(tests, "id").count() == tests.count()
    # Other settings start anew.
    assert not X.Stages(spark, out, {"draws": 2}).paths


def test_tuning_comparison_and_importance(spark, folder, tmp_path):
    tuned = X.model_jobs.tune_finalists(spark, folder, 2, out_dir=str(tmp_path / "t")).collect()
    assert {r["finalist"] for r in tuned} == {"hist_gradient_boosting", "random_forest"}
    chosen, = [r for r in tuned if r["selected"]]
    assert chosen["rmse_cv"] == min(r["rmse_cv"] for r in tuned)
    ranges = {"max_iter": (50, 199), "n_estimators": (50, 199), "max_depth": (3, 14),
              "learning_rate": (0.01, 0.31), "min_samples_leaf": (1, 19)}
    assert all(ranges[k][0] <= v <= ranges[k][1] for r in tuned for k, v in r["best_params"].items())
    weights = X.feature_importance(spark, folder, n_iter=1).collect()
    assert len(weights) == 20 and sum(r["importance"] for r in weights) == pytest.approx(1)
    assert [r["rank"] for r in sorted(weights, key=lambda r: (-r["importance"], r["feature"]))] == list(range(1, 21))
    models = X.model_jobs.compare_models(spark, folder).collect()
    assert len(models) == 5 and [r["rmse"] for r in models] == sorted(r["rmse"] for r in models)


def test_times_count_fitting_and_own_columns(spark, folder):
    small = X.sweep(spark, folder, [["query_length"], X.ALL_FAMILIES], "stemmed", SMALL)
    assert 0 < small[0][-1] < small[1][-1]
    both = X.model_jobs.baseline_run(spark, folder, n_estimators=2).collect()
    assert sorted(r["stemming"] for r in both) == [False, True]
    assert len({r["train_time_s"] for r in both}) == 2 and all(r["rmse_split"] > 0 for r in both)
    row = X.model_jobs.evaluate_model(spark, folder).first()
    assert row["train_time_s"] > 0 and row["rmse_cv"] > 0
