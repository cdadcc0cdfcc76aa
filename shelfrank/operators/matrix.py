"""The feature matrix: chosen families, one numeric row per pair.

Builds only what the chosen families need: the description join only if a
family reads descriptions, the attribute reduction only for attribute
families, the IDF fit only for TF-IDF, and the Arrow similarity UDF only for
the two string-similarity families.  All column-expression families land in a
single projection over shared token arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.similarity import similarity_udf
from shelfrank.operators.attributes import attach_attributes, product_attribute_values
from shelfrank.operators.features import (
    ALL_FAMILIES, ATTRIBUTE_FAMILIES, DESCRIPTION_FAMILIES, FAMILY_COLUMNS,
    PYTHON_FAMILIES, description_words, family_columns, spread, stemmed_descriptions,
    stemmed_pairs,
    with_description_text, with_tokens,
)
from shelfrank.operators.tfidf import with_tfidf_similarity
from shelfrank.session import materialize

KEY_COLUMNS = ["id", "is_train", "relevance"]


class FeatureSetError(ValueError):
    """An unknown or repeated family name in a feature set."""


def validate_feature_set(families) -> list[str]:
    families = list(families)
    unknown = [f for f in families if f not in FAMILY_COLUMNS]
    repeated = sorted({f for f in families if families.count(f) > 1})
    if unknown or repeated or not families:
        raise FeatureSetError(
            f"bad feature set {families}: unknown {unknown}, repeated {repeated}")
    return families


def feature_columns(families) -> list[str]:
    """Output columns of the families, in the given family order."""
    return [c for f in families for c in FAMILY_COLUMNS[f]]


def feature_matrix(train: DataFrame, test: DataFrame, descriptions: DataFrame,
                   attributes: DataFrame | None, families, stem: bool = True,
                   idf: DataFrame | None = None) -> DataFrame:
    """id, is_train, relevance and the families' columns in the caller's order.

    ``idf`` is the fitted TF-IDF state; when None it is fitted on the training
    pairs of this call.
    """
    families = validate_feature_set(families)
    needs_desc = any(f in DESCRIPTION_FAMILIES for f in families)
    python_families = [f for f in families if f in PYTHON_FAMILIES]
    pairs = stemmed_pairs(train, test, stem)
    if python_families:
        # The similarity UDF is CPU-bound per pair: spread pairs by id (not by
        # product, so a hot product cannot load one task) over every core.
        pairs = spread(pairs, "id")
    desc = stemmed_descriptions(descriptions, stem) if needs_desc else None
    if "tfidf_similarity" in families:
        if stem:
            # The TF-IDF plan reads the stemmed texts several times; stem once.
            pairs, desc = materialize(pairs), materialize(desc)
        pairs = with_tfidf_similarity(pairs, desc, idf)
    texts = with_description_text(pairs, None if desc is None else description_words(desc, families))
    if any(f in ATTRIBUTE_FAMILIES for f in families):
        if attributes is None:
            raise ValueError("attribute families need the attribute table")
        texts = attach_attributes(texts, product_attribute_values(attributes))
    texts = with_tokens(texts, families)

    exprs = {}
    for f in families:
        if f not in PYTHON_FAMILIES and f != "tfidf_similarity":
            exprs.update(family_columns(f))
    keep = KEY_COLUMNS + (["tfidf_similarity"] if "tfidf_similarity" in families else [])
    if python_families:
        keep += ["q", "t", "d", "product_uid"]
    frame = texts.select(*keep, *[e.alias(n) for n, e in exprs.items()])
    if python_families:
        # Rows of one product sit together after the description join; sorting
        # inside each partition (no shuffle) lets the matcher reuse its index.
        frame = (frame.sortWithinPartitions("product_uid")
                 .withColumn("_sim", similarity_udf(python_families)(
                     F.col("q"), F.col("t"), F.col("d"))))
        exprs_py = {c: F.col("_sim")[c] for f in python_families for c in FAMILY_COLUMNS[f]}
        frame = frame.select("*", *[e.alias(n) for n, e in exprs_py.items()])
    return frame.select(*KEY_COLUMNS, *feature_columns(families))


def full_feature_matrix(train, test, descriptions, attributes, stem=True, idf=None):
    """All 20 columns of the 15 families."""
    return feature_matrix(train, test, descriptions, attributes, ALL_FAMILIES, stem, idf)
