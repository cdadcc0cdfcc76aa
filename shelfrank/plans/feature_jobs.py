"""Jobs over the relevance inputs folder: pairs, stemming, attributes, features.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that must leave a table behind write it under
``out_dir`` (by default a fresh folder under the session's checkpoint folder)
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import attributes as attrs
from shelfrank.operators import drift, latent, search, spelling, stemming, translations
from shelfrank.operators.features import ALL_FAMILIES, FAMILY_COLUMNS, stemmed_descriptions, stemmed_pairs
from shelfrank.operators.matrix import feature_columns, feature_matrix
from shelfrank.operators.pairs import load_pairs as build_pairs
from shelfrank.operators.tfidf import fit_idf
from shelfrank.session import materialize, scratch_path
from shelfrank.sources.exports import ingest_exports
from shelfrank.sources.tables import read_tables

PAIR_INPUTS = ["train_pairs", "test_pairs", "product_descriptions"]
ALL_INPUTS = PAIR_INPUTS + ["product_attributes"]


def _inputs(spark, data_dir, names=ALL_INPUTS):
    t = read_tables(spark, data_dir, names)
    return (t["train_pairs"], t["test_pairs"], t.get("product_descriptions"),
            t.get("product_attributes"))


def load_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the pair inputs, build the pairs table, write it and return it."""
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    out = out_dir or scratch_path(spark, "pairs")
    build_pairs(train, test, desc).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the exported files of all four raw inputs, write a typed table of each, return all records."""
    return ingest_exports(read_tables(spark, data_dir, ["raw_exports"])["raw_exports"], out_dir)


def catalog_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best products of the whole catalog for every distinct query."""
    return search.search(*_inputs(spark, data_dir, PAIR_INPUTS)[:3], k)


def spelling_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's query with words that the catalog does not know corrected."""
    return spelling.corrected_queries(*_inputs(spark, data_dir, PAIR_INPUTS)[:3])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature is distributed differently among graded and ungraded pairs."""
    return drift.feature_drift(feature_matrix(*_inputs(spark, data_dir), ALL_FAMILIES), feature_columns(ALL_FAMILIES))


def query_mean_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean grade of the other graded pairs of each pair's query."""
    train, test, _, _ = _inputs(spark, data_dir, ["train_pairs", "test_pairs"])
    return drift.query_mean_relevance(stemmed_pairs(train, test, True))


def lsa_similarity(spark: SparkSession, data_dir: str, stem: bool = True, k: int = 100) -> DataFrame:
    """How close each pair's query and product text are in a space of ``k`` latent directions."""
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    # Both texts are read several times; stem them once.
    return latent.lsa_similarity(materialize(stemmed_pairs(train, test, stem)),
                                 materialize(stemmed_descriptions(desc, stem)), k)


def word_translations(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Which title words answer each query word, with their probabilities."""
    train, test, _, _ = _inputs(spark, data_dir, ["train_pairs", "test_pairs"])
    return translations.word_translations(stemmed_pairs(train, test.limit(0), True), rounds)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    return stemming.stem_corpus(train, test, desc)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    return stemming.stem_vocabulary(train, test, desc)


def product_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, attributes = _inputs(spark, data_dir, ["train_pairs", "test_pairs",
                                                    "product_attributes"])
    return attrs.product_attribute_values(attributes)


def attribute_quarantine(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantined attribute tables; return the quarantine."""
    attributes = read_tables(spark, data_dir, ["product_attributes"])["product_attributes"]
    clean, quarantined = attrs.split_quarantine(attributes)
    out = out_dir or scratch_path(spark, "attributes")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def idf_table(spark: SparkSession, data_dir: str, stem: bool = True) -> DataFrame:
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    return fit_idf(stemmed_pairs(train, test, stem), stemmed_descriptions(desc, stem))


def family(spark: SparkSession, data_dir: str, name: str, stem: bool = True) -> DataFrame:
    """id and the columns of one feature family for every pair."""
    train, test, desc, attributes = _inputs(spark, data_dir)
    matrix = feature_matrix(train, test, desc, attributes, [name], stem)
    return matrix.select("id", *FAMILY_COLUMNS[name])


def query_length(spark, data_dir, stem=True):
    return family(spark, data_dir, "query_length", stem)


def common_words(spark, data_dir, stem=True):
    return family(spark, data_dir, "common_words", stem)


def brand_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "brand_match", stem)


def tfidf_similarity(spark, data_dir, stem=True):
    return family(spark, data_dir, "tfidf_similarity", stem)


def query_has_number(spark, data_dir, stem=True):
    return family(spark, data_dir, "query_has_number", stem)


def unit_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "unit_match", stem)


def initial_term_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "initial_term_match", stem)


def material_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "material_match", stem)


def color_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "color_match", stem)


def jaccard(spark, data_dir, stem=True):
    return family(spark, data_dir, "jaccard", stem)


def bigram_overlap(spark, data_dir, stem=True):
    return family(spark, data_dir, "bigram_overlap", stem)


def fuzzy(spark, data_dir, stem=True):
    return family(spark, data_dir, "fuzzy", stem)


def edit_distance(spark, data_dir, stem=True):
    return family(spark, data_dir, "edit_distance", stem)


def numeric_unit_consistency(spark, data_dir, stem=True):
    return family(spark, data_dir, "numeric_unit_consistency", stem)


def query_category_match(spark, data_dir, stem=True):
    return family(spark, data_dir, "query_category_match", stem)


def feature_matrix_job(spark: SparkSession, data_dir: str, families=None,
                       stem: bool = True) -> DataFrame:
    """The matrix of the chosen families (all fifteen by default)."""
    from shelfrank.operators.features import ALL_FAMILIES
    train, test, desc, attributes = _inputs(spark, data_dir)
    return feature_matrix(train, test, desc, attributes, families or ALL_FAMILIES, stem)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features centered and scaled by training mean and spread."""
    from shelfrank.operators.models import scale_columns
    train, test, desc, _ = _inputs(spark, data_dir, PAIR_INPUTS)
    fams = ["query_length", "common_words"]
    matrix = feature_matrix(train, test, desc, None, fams, True)
    cols = feature_columns(fams)
    scaled = scale_columns(matrix, cols, fit_rows=F.col("is_train"))
    return scaled.select("id", "is_train",
                         *[F.col(c).alias(f"scaled_{c}") for c in cols])
