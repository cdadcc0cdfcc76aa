"""The feature matrix against a row-by-row Python statement of each family.

Runs on the small real tables (TEST_DATA_DIR/sf0.001) and on the copy with
nulls, repeated rows and repeated keys (TEST_DATA_DIR/odd, when present).
"""

import difflib
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from shelfrank.functions.porter2 import stem_text
from shelfrank.functions.similarity import token_sort_ratio
from shelfrank.functions.text import CATEGORY_KEYWORDS, COLORS, MATERIALS, UNITS
from shelfrank.operators.features import ALL_FAMILIES
from shelfrank.operators.matrix import feature_matrix
from shelfrank.sources.tables import read_tables

TERM = re.compile(r"[^\W]{2,}")
KEYWORDS = [w for ws in CATEGORY_KEYWORDS.values() for w in ws]


def has_digit(w):
    return any(c.isdecimal() or c in "¹²³" for c in w)


def attribute_values(attrs: pd.DataFrame, pick):
    out = {}
    for uid, name, value in attrs.itertuples(index=False):
        if pd.isna(uid) or name is None or value is None or value in ("", "N/A"):
            continue
        if pick(name):
            v = stem_text(value)
            if v:
                out.setdefault(int(uid), set()).add(v)
    return out


def expected_rows(train, test, desc, attrs, stem):
    norm = stem_text if stem else (lambda x: x or "")
    dmap = {int(u): norm(d or "") for u, d in desc.itertuples(index=False)}
    brands = attribute_values(attrs, lambda n: n == "MFG Brand Name")
    mats = attribute_values(attrs, lambda n: "material" in n.lower())
    cols = attribute_values(attrs, lambda n: "color" in n.lower())
    pairs = [(r.id, r.product_uid, norm(r.product_title), norm(r.search_term), True)
             for r in train.itertuples()] + \
            [(r.id, r.product_uid, norm(r.product_title), norm(r.search_term), False)
             for r in test.itertuples()]
    docs = [f"{t} {dmap.get(p, '')}" for _, p, t, _, tr in pairs if tr]
    df = Counter(term for doc in docs for term in set(TERM.findall(doc.lower())))
    idf = {term: math.log((1 + len(docs)) / (1 + c)) + 1 for term, c in df.items()}

    def vec(text):
        v = {w: c * idf[w] for w, c in Counter(TERM.findall(text.lower())).items() if w in idf}
        n = math.sqrt(sum(x * x for x in v.values()))
        return {w: x / n for w, x in v.items()} if n else {}

    out = {}
    for i, p, t, q, _ in pairs:
        d = dmap.get(p, "")
        Q, T, D = q.split(), t.split(), d.split()
        ql = {w.lower() for w in Q}
        tl, dl = {w.lower() for w in T}, {w.lower() for w in D}
        big = lambda ws: {(a.lower(), b.lower()) for a, b in zip(ws, ws[1:])}
        vq, vp = vec(q), vec(f"{t} {d}")
        shared = set(Q) & set(T + D)
        m, c = mats.get(p, set()), cols.get(p, set())
        out[i] = {
            "query_length": len(Q),
            "title_overlap": sum(w in t for w in Q),
            "description_overlap": sum(w in d for w in Q),
            "brand_match": max([sum(w in b for w in Q) for b in brands.get(p, set())] or [0]),
            "tfidf_similarity": sum(x * vp.get(w, 0.0) for w, x in vq.items()),
            "query_has_number": sum(has_digit(w) for w in Q),
            "unit_match": int(any(w in UNITS and (w in t or w in d) for w in Q)),
            "initial_term_match": sum(w in t for w in Q[:2]),
            "material_match": int(any(w in MATERIALS and any(w in v for v in m) for w in Q)),
            "color_match": int(any(k in q and any(k in v for v in c) for k in COLORS)),
            "jaccard_title": len(ql & tl) / len(ql | tl) if ql | tl else 0.0,
            "jaccard_description": len(ql & dl) / len(ql | dl) if ql | dl else 0.0,
            "bigram_overlap_title": len(big(Q) & big(T)),
            "bigram_overlap_description": len(big(Q) & big(D)),
            "fuzzy_title": token_sort_ratio(q, t),
            "fuzzy_description": token_sort_ratio(q, d),
            "edit_distance_title": difflib.SequenceMatcher(None, q.lower(), t.lower()).ratio(),
            "edit_distance_description":
                difflib.SequenceMatcher(None, q.lower(), d.lower()).ratio(),
            "numeric_unit_consistency":
                float(sum(has_digit(w) or w in UNITS for w in shared)),
            "query_category_match": int(any(k in q.lower() for k in KEYWORDS)),
        }
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stem", [True, False])
def test_feature_matrix_equals_row_by_row_definitions(spark, data_root, folder, stem):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    t = read_tables(spark, path, ["train_pairs", "test_pairs", "product_descriptions",
                                  "product_attributes"])
    got = feature_matrix(t["train_pairs"], t["test_pairs"], t["product_descriptions"],
                         t["product_attributes"], ALL_FAMILIES, stem).toPandas()
    want = expected_rows(*(t[n].toPandas() for n in ("train_pairs", "test_pairs",
                                                      "product_descriptions",
                                                      "product_attributes")), stem)
    assert len(got) == len(want) == got["id"].nunique()
    bad = []
    for row in got.itertuples(index=False):
        exp = want[row.id]
        for col, value in exp.items():
            if not math.isclose(getattr(row, col), value, abs_tol=1e-9):
                bad.append((row.id, col, getattr(row, col), value))
    assert not bad, bad[:5]
