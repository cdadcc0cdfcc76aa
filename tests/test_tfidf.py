"""TF-IDF similarity against a direct computation over the same documents."""

import math
import re
from collections import Counter

import pytest

from shelfrank.operators.features import stemmed_descriptions, stemmed_pairs
from shelfrank.operators.matrix import feature_matrix
from shelfrank.operators.tfidf import document_terms, documents, fit_idf
from tests.fixtures import frames

TRAIN = [
    (1, 10, "Exterior red paint", "red paint", 2.5),
    (2, 10, "Exterior red paint", "paint primer", 2.0),
    (3, 10, "Exterior red paint", "red", 3.0),
    (4, 11, "Steel shelving unit", "steel shelf", 2.0),
]
TEST = [(5, 12, "Brass valve", "brass valve 12 in"), (6, 11, "Steel shelving unit", "unit")]
DESC = [(10, "Weatherproof exterior paint, red"), (11, "Five shelf steel unit")]
TERM = re.compile(r"[^\W]{2,}")


def vector(text, idf):
    counts = Counter(t for t in TERM.findall(text.lower()) if t in idf)
    v = {t: c * idf[t] for t, c in counts.items()}
    norm = math.sqrt(sum(x * x for x in v.values()))
    return {t: x / norm for t, x in v.items()} if norm else {}


def brute_force():
    desc = dict(DESC)
    docs = [f"{t} {desc.get(p, '')}" for _, p, t, _, _ in TRAIN]
    n = len(docs)
    df = Counter(t for d in docs for t in set(TERM.findall(d.lower())))
    idf = {t: math.log((1 + n) / (1 + c)) + 1 for t, c in df.items()}
    out = {}
    for row in TRAIN + [r + (None,) for r in TEST]:
        i, p, t, q = row[:4]
        vq, vp = vector(q, idf), vector(f"{t} {desc.get(p, '')}", idf)
        out[i] = sum(x * vp.get(term, 0.0) for term, x in vq.items())
    return idf, out


def test_idf_counts_a_product_once_per_training_pair(spark):
    tr, te, de, _ = frames(spark, TRAIN, TEST, DESC)
    fitted = fit_idf(stemmed_pairs(tr, te, False), stemmed_descriptions(de, False))
    idf = {r["term"]: (r["df"], r["idf"]) for r in fitted.collect()}
    assert idf["exterior"][0] == 3 and idf["steel"][0] == 1
    expected, _ = brute_force()
    assert set(idf) == set(expected)
    for term, value in expected.items():
        assert idf[term][1] == pytest.approx(value)


def test_similarity_matches_direct_computation(spark):
    _, expected = brute_force()
    got = {r["id"]: r["tfidf_similarity"] for r in
           feature_matrix(*frames(spark, TRAIN, TEST, DESC), ["tfidf_similarity"], False)
           .collect()}
    assert got == pytest.approx(expected)


def test_ungraded_text_does_not_change_the_idf(spark):
    tr, te, de, _ = frames(spark, TRAIN, TEST, DESC)
    _, te_more, _, _ = frames(spark, TRAIN, TEST + [(9, 13, "brass brass brass", "brass")], DESC)
    desc = stemmed_descriptions(de, False)
    a = sorted(fit_idf(stemmed_pairs(tr, te, False), desc).collect())
    b = sorted(fit_idf(stemmed_pairs(tr, te_more, False), desc).collect())
    assert a == b


def test_terms_are_counted_within_the_row_of_their_document(spark):
    tr, te, de, _ = frames(spark, TRAIN, TEST, DESC)
    docs = document_terms(documents(stemmed_pairs(tr, te, False), stemmed_descriptions(de, False)))
    assert {(r["product_uid"], r["k_train"]): r["counts"] for r in docs.collect()} == {
        (10, 3): {"exterior": 2, "paint": 2, "red": 2, "weatherproof": 1},
        (11, 1): {"five": 1, "shelf": 1, "shelving": 1, "steel": 2, "unit": 2}, (12, 0): {"brass": 1, "valve": 1}}
