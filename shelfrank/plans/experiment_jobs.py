"""Experiment jobs: feature-set sweeps and searches, importances, scoring, whole runs.

A sweep builds one wide matrix per stemming variant holding the union of the
families its sets need, materializes it once, and evaluates every set as a
column projection of that table; the fits of all sets and variants run together.
Nothing is rebuilt per set.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators import models as M
from shelfrank.operators import profile
from shelfrank.operators import results as R
from shelfrank.operators.evaluation import score_candidates
from shelfrank.operators.features import ALL_FAMILIES, stemmed_descriptions, stemmed_pairs
from shelfrank.operators.matrix import feature_columns, feature_matrix, validate_feature_set
from shelfrank.operators.tfidf import fit_idf
from shelfrank.plans import model_jobs
from shelfrank.plans.model_jobs import by_id, fitting_table, stem_variants
from shelfrank.plans.stages import Stages
from shelfrank.session import materialize, scratch_path
from shelfrank.sources.csv_files import write_predictions
from shelfrank.sources.tables import path_exists, read_tables

INPUTS = ["train_pairs", "test_pairs", "product_descriptions", "product_attributes"]

# Named feature sets: the 17 presets, families in their listed order.
PRESETS = {
    "baseline": ["query_length", "common_words"],
    "core_3": ["query_length", "common_words", "initial_term_match"],
    "tfidf_3a": ["tfidf_similarity", "query_length", "common_words"],
    "tfidf_3b": ["tfidf_similarity", "query_length", "initial_term_match"],
    "tfidf_4": ["tfidf_similarity", "query_length", "initial_term_match", "common_words"],
    "tfidf_5": ["tfidf_similarity", "query_length", "initial_term_match", "common_words",
                "fuzzy"],
    "tfidf_6a": ["tfidf_similarity", "query_length", "jaccard", "query_has_number",
                 "common_words", "color_match"],
    "tfidf_6b": ["tfidf_similarity", "query_length", "initial_term_match", "common_words",
                 "fuzzy", "jaccard"],
    "core_semantic": ["tfidf_similarity", "initial_term_match", "jaccard", "fuzzy",
                      "bigram_overlap"],
    "no_tfidf_7": ["query_length", "initial_term_match", "jaccard", "common_words",
                   "color_match", "fuzzy", "bigram_overlap"],
    "tfidf_7": ["tfidf_similarity", "query_length", "initial_term_match", "common_words",
                "fuzzy", "jaccard", "query_has_number"],
    "tfidf_8": ["tfidf_similarity", "query_length", "initial_term_match", "fuzzy", "jaccard",
                "common_words", "query_has_number", "bigram_overlap"],
    "tfidf_9": ["tfidf_similarity", "query_length", "initial_term_match", "fuzzy", "jaccard",
                "common_words", "query_has_number", "color_match", "unit_match"],
    "tfidf_10": ["tfidf_similarity", "query_length", "initial_term_match", "fuzzy", "jaccard",
                 "common_words", "query_has_number", "color_match", "material_match",
                 "brand_match"],
    "domain_boosted": ["tfidf_similarity", "initial_term_match", "common_words", "color_match",
                       "unit_match", "numeric_unit_consistency", "edit_distance"],
    "tfidf_11": ["tfidf_similarity", "query_length", "initial_term_match", "fuzzy", "jaccard",
                 "common_words", "query_has_number", "color_match", "material_match",
                 "brand_match", "unit_match"],
    "tfidf_12": ["tfidf_similarity", "query_length", "initial_term_match", "fuzzy", "jaccard",
                 "common_words", "query_has_number", "color_match", "material_match",
                 "brand_match", "unit_match", "bigram_overlap"],
}

# A fixed set, alone and with each of three families added.
ADD_ONE_SETS = [PRESETS["no_tfidf_7"] + extra for extra in (
    [], ["edit_distance"], ["numeric_unit_consistency"], ["query_category_match"])]

SWEEP_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("stemming", T.BooleanType()),
    T.StructField("rmse_split", T.DoubleType()), T.StructField("rmse_cv", T.DoubleType()),
    T.StructField("rmse_std", T.DoubleType()), T.StructField("train_time_s", T.DoubleType()),
])


def default_candidates() -> list[list[str]]:
    """The 15 single families followed by the 17 presets."""
    return [[f] for f in ALL_FAMILIES] + [list(s) for s in PRESETS.values()]


def auto_candidates(sample_size: int = 30, seed: int = 42) -> list[list[str]]:
    """A seeded sample of the sets of one to four families."""
    space = R.candidate_sets(1, 4)
    rng = np.random.default_rng(seed)
    picks = rng.choice(len(space), size=min(sample_size, len(space)), replace=False)
    return [space[i] for i in sorted(picks)]


def _inputs(spark, data_dir):
    t = read_tables(spark, data_dir, INPUTS)
    return (t["train_pairs"], t["test_pairs"], t["product_descriptions"],
            t["product_attributes"])


def _union_families(feature_sets) -> list[str]:
    needed = {f for s in feature_sets for f in s}
    return [f for f in ALL_FAMILIES if f in needed]


def wide_matrix(spark, data_dir, families, stem: bool):
    """Materialized matrix of the graded pairs; returns (table, build seconds)."""
    train, test, desc, attrs = _inputs(spark, data_dir)
    started = time.perf_counter()
    table = fitting_table(feature_matrix(train, test.where(F.lit(False)), desc, attrs, families, stem))
    return table, time.perf_counter() - started


def sweep_matrices(matrices: dict[bool, tuple[DataFrame, float]], feature_sets, learner: str,
                   model_params: dict | None = None) -> list[tuple]:
    """Evaluate feature sets on the matrix of each stemming variant, given with its build seconds.

    A set's time is that of its own holdout fit and its columns' share of the
    time it took to build the matrix.
    """
    cases = [(place, stem, s) for place, stem in enumerate(matrices) for s in feature_sets]
    scores = score_candidates([matrix for matrix, _ in matrices.values()],
                              [(place, M.learner(learner, feature_columns(s), model_params))
                               for place, _, s in cases])
    rows = []
    for (_, stem, s), own in zip(cases, scores):
        matrix, seconds = matrices[stem]
        built = [c for c in feature_columns(ALL_FAMILIES) if c in matrix.columns]
        rows.append((list(s), len(s), stem, own.rmse_split, own.mean, own.deviation,
                     own.seconds + seconds * len(feature_columns(s)) / len(built)))
    return rows


def sweep(spark: SparkSession, data_dir: str, feature_sets, stem_mode: str = "both",
          model_params: dict | None = None, learner: str = "gradient_boosting") -> list[tuple]:
    """Evaluate feature sets per stemming variant; one wide matrix per variant."""
    feature_sets = [validate_feature_set(s) for s in feature_sets]
    matrices = {stem: wide_matrix(spark, data_dir, _union_families(feature_sets), stem)
                for stem in stem_variants(stem_mode)}
    return sweep_matrices(matrices, feature_sets, learner, model_params)


def _sweep_frame(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, SWEEP_SCHEMA).orderBy("rmse_cv", R.features_text())


def feature_sweep(spark: SparkSession, data_dir: str, feature_sets=None,
                  stem_mode: str = "both", model_params: dict | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Sweep feature sets (all presets unless given); write results."""
    sets = feature_sets or list(PRESETS.values())
    frame = _sweep_frame(spark, sweep(spark, data_dir, sets, stem_mode, model_params))
    out = out_dir or scratch_path(spark, "feature_sweep")
    frame.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("rmse_cv", R.features_text())


def add_one_benchmark(spark: SparkSession, data_dir: str, stem_mode: str = "both",
                      model_params: dict | None = None,
                      learner: str = "gradient_boosting") -> DataFrame:
    """The seven-family base set alone and with each of three added families."""
    return _sweep_frame(spark, sweep(spark, data_dir, ADD_ONE_SETS, stem_mode, model_params, learner))


SEARCH_COLUMNS = ["features", "num_features", "stemming", "rmse_split", "rmse_cv", "rmse_std",
                  "train_time_s", "search_mode", "random_seed"]


def feature_search(spark: SparkSession, data_dir: str, search_mode: str = "default",
                   feature_sets=None, sample_size: int = 30, random_seed: int = 42,
                   stem_mode: str = "both", model_params: dict | None = None,
                   run_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Search feature sets, append each result durably, merge with saved results.

    The rows of a finished stemming variant are appended at once to the results
    table under ``out_dir``; a restarted search with the same ``run_id`` and
    ``out_dir`` skips what is already there, so a stop loses at most the variant
    in flight.  The output is the saved history plus all appended
    rows, reduced to the newest row per merge key.
    """
    if search_mode == "default":
        sets = default_candidates()
    elif search_mode == "auto":
        sets = auto_candidates(sample_size, random_seed)
    elif search_mode == "custom":
        sets = feature_sets or [PRESETS["baseline"], PRESETS["core_3"]]
    else:
        raise ValueError(f"unknown search mode {search_mode!r}")
    sets = [validate_feature_set(s) for s in sets]
    run_id = run_id or f"search-{uuid.uuid4().hex[:12]}"
    out = out_dir or scratch_path(spark, "feature_search")
    appended = f"{out}/appended"
    history = read_tables(spark, data_dir, ["search_history"])["search_history"]

    done = set()
    if path_exists(spark, appended):
        prior = spark.read.schema(history.schema).parquet(appended) \
            .where(F.col("run_id") == run_id)
        done = {(tuple(r["features"]), r["stemming"]) for r in
                prior.select("features", "stemming").collect()}

    def append(rows):
        now = dt.datetime.now(dt.timezone.utc)
        records = [(run_id, *row, search_mode, int(random_seed), now) for row in rows]
        spark.createDataFrame(records, history.schema) \
            .coalesce(1).write.mode("append").parquet(appended)

    for stem in stem_variants(stem_mode):
        todo = [s for s in sets if (tuple(s), stem) not in done]
        if todo:
            append(sweep(spark, data_dir, todo, "stemmed" if stem else "unstemmed", model_params))
    new_rows = spark.read.schema(history.schema).parquet(appended)
    merged = R.merge_results(history.unionByName(new_rows))
    return merged.select(*SEARCH_COLUMNS)


def winner(tuning: DataFrame) -> tuple[str, dict]:
    """Name and parameters of the selected finalist."""
    row = tuning.where("selected").first()
    return row["finalist"], dict(row["best_params"])


def feature_importance(spark: SparkSession, data_dir: str, stem: bool = True,
                       n_iter: int = 10) -> DataFrame:
    """Impurity importances of all 20 columns in the tuned winner."""
    tuning = model_jobs.tuning_table(spark, model_jobs.tuned_finalists(spark, data_dir, n_iter))
    return importances(wide_matrix(spark, data_dir, ALL_FAMILIES, stem)[0], *winner(tuning))


def importances(matrix: DataFrame, learner: str, params: dict) -> DataFrame:
    """Rank all feature columns by their importance in a model of the graded rows."""
    cols = feature_columns(ALL_FAMILIES)
    weights = M.learner(learner, cols, params).fit(matrix).importances
    rows = sorted(zip(cols, [float(w) for w in weights]), key=lambda r: (-r[1], r[0]))
    return matrix.sparkSession.createDataFrame([(name, w, i) for i, (name, w) in enumerate(rows, 1)],
                                               "feature string, importance double, rank int")


def clip_round(col) -> F.Column:
    """Clamp to [1, 3] and round half to even to two decimals; null stays null.

    ``rint(x * 100) / 100`` rounds the binary value the way NumPy does;
    ``bround`` would round its shortest decimal text instead (2.675 -> 2.68).
    """
    clamped = F.least(F.greatest(col, F.lit(1.0)), F.lit(3.0))
    return F.when(col.isNull(), None).otherwise(F.rint(clamped * 100.0) / 100.0)


def best_set(spark, data_dir) -> tuple[list[str], bool]:
    history = read_tables(spark, data_dir, ["search_history"])["search_history"]
    row = R.best_feature_set(history).first()
    return list(row["features"]), bool(row["stemming"])


def fit_scoring_model(spark, data_dir, families, stem, model_params=None,
                      learner: str = "gradient_boosting"):
    """Fit the scoring model on all graded pairs; returns (model, idf state)."""
    train, test, desc, attrs = _inputs(spark, data_dir)
    idf = None
    if "tfidf_similarity" in families:
        idf = materialize(fit_idf(stemmed_pairs(train, test.where(F.lit(False)), stem),
                                  stemmed_descriptions(desc, stem)))
    graded = fitting_table(feature_matrix(train, test.where(F.lit(False)), desc, attrs,
                                          families, stem, idf))
    model = M.learner(learner, feature_columns(families), model_params).fit(graded)
    return model, idf


def score_pairs(model, pairs: DataFrame, train: DataFrame, desc, attrs, families, stem,
                idf) -> DataFrame:
    """id, relevance for ungraded ``pairs`` with a fitted model and IDF state."""
    matrix = feature_matrix(train.where(F.lit(False)), pairs, desc, attrs, families, stem, idf)
    scored = model.transform(matrix)
    return scored.select("id", clip_round(F.col("prediction")).alias("relevance"))


def predict_unlabeled(spark: SparkSession, data_dir: str, model_params: dict | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Score every ungraded pair with the best saved feature set; write id,relevance."""
    families, stem = best_set(spark, data_dir)
    model, idf = fit_scoring_model(spark, data_dir, families, stem, model_params)
    train, test, desc, attrs = _inputs(spark, data_dir)
    scored = score_pairs(model, test, train, desc, attrs, families, stem, idf)
    out = out_dir or scratch_path(spark, "predictions")
    write_predictions(scored, out)
    schema = "id bigint, relevance double"
    return spark.read.schema(schema).option("header", True).csv(out)


# --- the whole experiment -----------------------------------------------------

def run_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   n_iter: int = 10, bags: int = 45, stem_mode: str = "both") -> Stages:
    """Profile, baseline, comparison, tuning, sweep, importances and scores, stage by stage.

    The matrix of each stemming variant holds all families and all pairs and
    serves every later stage.  A run that was stopped goes on after its last
    finished stage when it is started again with the same ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "runs")
    train, test, desc, attrs = _inputs(spark, data_dir)
    stages = Stages(spark, out, {"data": data_dir, "draws": n_iter, "bags": bags, "variants": stem_mode})
    stages.table("dataset_summary", lambda: profile.dataset_summary(train))
    matrices = {}
    for stem in stem_variants(stem_mode):
        name = "matrix_stemmed" if stem else "matrix_unstemmed"
        matrix = stages.table(name, lambda stem=stem: feature_matrix(train, test, desc, attrs, ALL_FAMILIES, stem))
        matrices[stem] = matrix, stages.seconds[name]
    graded = {stem: (matrix.where("is_train"), seconds) for stem, (matrix, seconds) in matrices.items()}
    main = next(iter(graded.values()))[0]
    cols = feature_columns(model_jobs.WITH_TFIDF)
    stages.table("baseline", lambda: model_jobs.baseline({s: m for s, (m, _) in graded.items()}, bags))
    stages.table("model_comparison", lambda: model_jobs.compare(by_id(main), cols))
    learner, params = winner(stages.table("tuning", lambda: model_jobs.tuning_table(
        spark, model_jobs.tune(main, cols, n_iter))))

    def evaluate() -> DataFrame:
        # The presets and the sets of the add-one benchmark are fitted together.
        rows = sweep_matrices(graded, [*PRESETS.values(), *ADD_ONE_SETS[1:]], learner, params)
        return spark.createDataFrame(rows, SWEEP_SCHEMA)

    best = stages.table("feature_sets", evaluate).where(~F.col("features").isin(
        *[F.lit(s) for s in ADD_ONE_SETS[1:]])).orderBy("rmse_cv", R.features_text(), F.desc("stemming")).first()
    matrix = matrices[best.stemming][0]
    stages.table("feature_importance", lambda: importances(matrix.where("is_train"), learner, params))

    def score() -> DataFrame:
        model = M.learner(learner, feature_columns(best.features), params).fit(matrix.where("is_train"))
        return model.transform(matrix.where("not is_train")).select(
            "id", clip_round(F.col("prediction")).alias("relevance"))

    stages.table("predictions", score)

    def summary() -> DataFrame:
        top = stages.table("feature_importance", lambda: None).orderBy("rank").limit(12).collect()
        record = (
            out.rstrip("/").rsplit("/", 1)[-1], learner, list(best.features), params,
            (best.rmse_split, best.rmse_cv, best.rmse_std, best.train_time_s, best.num_features),
            [r.feature for r in top], dict(stages.paths),
            (dt.datetime.now(dt.timezone.utc), stem_mode, best.stemming, 42, data_dir))
        return spark.createDataFrame([record], SUMMARY_SCHEMA)

    stages.table("results_summary", summary)
    return stages


def full_relevance_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       n_iter: int = 10, bags: int = 45, stem_mode: str = "both") -> DataFrame:
    """Run the whole experiment; one row per stage with its time and the table it wrote."""
    stages = run_experiment(spark, data_dir, out_dir, n_iter, bags, stem_mode)
    write_predictions(spark.read.parquet(stages.paths["predictions"]), f"{stages.out}/submission")
    return spark.createDataFrame([(i, name, stages.seconds[name], path) for i, (name, path)
                                  in enumerate(stages.paths.items(), 1)],
                                 "position int, stage string, seconds double, output string")


SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("best_model", T.StringType()),
    T.StructField("best_feature_set", T.ArrayType(T.StringType())),
    T.StructField("model_params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("metrics", T.StructType([
        T.StructField("rmse_split", T.DoubleType()), T.StructField("rmse_cv", T.DoubleType()),
        T.StructField("rmse_std", T.DoubleType()), T.StructField("train_time_s", T.DoubleType()),
        T.StructField("num_features", T.IntegerType()),
    ])),
    T.StructField("top_features", T.ArrayType(T.StringType())),
    T.StructField("artifacts", T.MapType(T.StringType(), T.StringType())),
    T.StructField("run_context", T.StructType([
        T.StructField("created_at", T.TimestampType()),
        T.StructField("stem_mode", T.StringType()),
        T.StructField("stemming", T.BooleanType()),
        T.StructField("random_seed", T.IntegerType()),
        T.StructField("data_dir", T.StringType()),
    ])),
])


def run_summary_record(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       n_iter: int = 10, bags: int = 45, stem_mode: str = "both") -> DataFrame:
    """Run the experiment, or go on with it, and write its nested summary record as JSON."""
    stages = run_experiment(spark, data_dir, out_dir, n_iter, bags, stem_mode)
    record = spark.read.parquet(stages.paths["results_summary"])
    record.coalesce(1).write.mode("overwrite").json(f"{stages.out}/summary_record")
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{stages.out}/summary_record")
