"""Feature families on small hand-built pairs: golden values and edge cases."""

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.features import ALL_FAMILIES, description_words
from shelfrank.operators.matrix import FeatureSetError, feature_matrix
from tests.fixtures import four_pairs, frames

GOLDEN = {
    "query_length": [2, 3, 2, 2], "title_overlap": [2, 3, 2, 1],
    "description_overlap": [1, 3, 1, 2], "brand_match": [0, 0, 0, 0],
    "tfidf_similarity": [0.670820, 0.816497, 0.639602, 0.0],
    "query_has_number": [0, 1, 0, 0], "unit_match": [0, 1, 0, 0],
    "initial_term_match": [2, 2, 2, 1], "material_match": [0, 0, 0, 0],
    "color_match": [0, 0, 0, 0],
    "jaccard_title": [0.666667, 0.75, 0.666667, 0.666667],
    "jaccard_description": [0.25, 0.5, 0.2, 0.333333],
    "bigram_overlap_title": [1, 1, 1, 0], "bigram_overlap_description": [0, 1, 0, 1],
    "fuzzy_title": [67, 73, 71, 84], "fuzzy_description": [39, 56, 38, 55],
    "edit_distance_title": [0.666667, 0.424242, 0.709677, 0.838710],
    "edit_distance_description": [0.444444, 0.558140, 0.428571, 0.553191],
    "numeric_unit_consistency": [0.0, 2.0, 0.0, 0.0],
    "query_category_match": [1, 0, 1, 0],
}


def test_four_pair_golden_values(spark):
    matrix = feature_matrix(*four_pairs(spark), ALL_FAMILIES, stem=False)
    rows = matrix.orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2, 3, 4]
    assert [r["is_train"] for r in rows] == [True, True, True, False]
    for col, expected in GOLDEN.items():
        got = [r[col] for r in rows]
        assert got == pytest.approx(expected, abs=1e-6), col


def _one(spark, families, query, title="", desc=None, attrs=(), stem=False):
    train = [(1, 7, title, query, 2.0)]
    descriptions = [] if desc is None else [(7, desc)]
    m = feature_matrix(*frames(spark, train, [], descriptions, attrs), families, stem)
    return m.first()


def test_several_color_values_keep_one_row(spark):
    attrs = [(7, "Color", "Red"), (7, "Color Family", "Blue")]
    train = [(1, 7, "t", "red paint", 2.0)]
    m = feature_matrix(*frames(spark, train, [], [], attrs), ["color_match"], False)
    assert m.count() == 1 and m.first()["color_match"] == 1


def test_missing_description_is_empty(spark):
    assert _one(spark, ["common_words"], "red paint", "red")["description_overlap"] == 0


def test_tab_only_separates_tokens(spark):
    assert _one(spark, ["common_words"], "red\tpaint", "red paint")["title_overlap"] == 2


def test_repeated_tokens_and_substrings(spark):
    row = _one(spark, ["common_words", "unit_match", "jaccard"], "in in", "paint")
    assert row["title_overlap"] == 2 and row["unit_match"] == 1 and row["jaccard_title"] == 0


def test_color_inside_a_word(spark):
    assert _one(spark, ["color_match"], "tv stand", attrs=[(7, "Color", "Tan")])["color_match"] == 1


@pytest.mark.parametrize("stem", [False, True])
def test_unstemmed_lexicon_word_never_matches_stemmed_value(spark, stem):
    row = _one(spark, ["color_match"], "navy rug", attrs=[(7, "Color", "Navy")], stem=stem)
    assert row["color_match"] == 0


def test_empty_texts(spark):
    fams = ["query_length", "common_words", "jaccard", "tfidf_similarity", "edit_distance"]
    row = _one(spark, fams, "", "", "")
    assert row["query_length"] == 0 and row["title_overlap"] == 0
    assert row["jaccard_title"] == 0 and row["tfidf_similarity"] == 0
    assert row["edit_distance_title"] == 1.0


def test_digit_tokens(spark):
    assert _one(spark, ["query_has_number"], "2x4 12v m²")["query_has_number"] == 3


def test_brand_match_counts_the_best_brand(spark):
    # A second, conflicting brand row must not add a pair row.
    attrs = [(7, "MFG Brand Name", "Acme Tools"), (7, "MFG Brand Name", "ToolCo"),
             (7, "mfg brand name", "acme tools")]
    train = [(1, 7, "t", "acme tools drill", 2.0)]
    m = feature_matrix(*frames(spark, train, [], [], attrs), ["brand_match"], True)
    assert m.count() == 1 and m.first()["brand_match"] == 2


def test_unknown_or_repeated_family_fails(spark):
    with pytest.raises(FeatureSetError):
        feature_matrix(*four_pairs(spark), ["query_length", "nope"])
    with pytest.raises(FeatureSetError):
        feature_matrix(*four_pairs(spark), ["jaccard", "jaccard"])


def test_column_families_stay_in_the_jvm(spark):
    # Attribute values are always stemmed (a Python step before the join), and
    # the two similarity families are Arrow UDFs; every other family must be
    # pure JVM expressions.
    python_steps = ("fuzzy", "edit_distance", "brand_match", "material_match", "color_match")
    fams = [f for f in ALL_FAMILIES if f not in python_steps]
    plan = feature_matrix(*four_pairs(spark), fams, stem=False)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_caller_order_is_kept(spark):
    m = feature_matrix(*four_pairs(spark), ["jaccard", "query_length"], stem=False)
    assert m.columns == ["id", "is_train", "relevance", "jaccard_title",
                         "jaccard_description", "query_length"]


def test_a_description_brings_no_arrays_of_its_words(spark):
    text = "Red 4 ft  Ladder\tred"
    descriptions = spark.createDataFrame([(7, text)], "product_uid long, d string")
    assert description_words(descriptions, ALL_FAMILIES).first().asDict() == {
        "product_uid": 7, "d": text, "d_low": " red 4 ft ladder red ", "d_words": 4, "d_numbers": ["4", "ft"]}


def test_description_words_are_matched_whole(spark):
    fams = ["jaccard", "bigram_overlap", "numeric_unit_consistency"]
    row = _one(spark, fams, "Ladder red 4 ft ladder red 40", desc="red 4 ft  Ladder\tred 400")
    assert row["jaccard_description"] == pytest.approx(4 / 6)
    assert row["bigram_overlap_description"] == 4        # ladder red, red 4, 4 ft, ft ladder
    assert row["numeric_unit_consistency"] == 2
