"""Latent similarity and word translations against direct computations over made-up products."""

import random
from collections import defaultdict

import numpy as np
import pytest
from shelfrank.operators.translations import word_translations
from tests.test_tfidf import TERM, vector

WORDS = [f"{a}{b}" for a in ("steel", "brass", "drill", "paint", "lamp", "hinge") for b in ("", "en", "er", "y", "ish")]


@pytest.fixture(scope="module")
def shop():
    draw = random.Random(8)
    some = lambda n: " ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=n))
    titles = [some(draw.randint(2, 9)) for _ in range(70)]
    pairs = [(i, i % 70, titles[i % 70], some(draw.randint(1, 3)), draw.choice([1.0, 2.33, 3.0])) for i in range(150)]
    return pairs + [(200, 3, titles[3], "nothing known", 2.0), (201, 80, "", "", 1.0), (202, 4, titles[4], titles[4], 3.0)]


def exact(pairs, test, k):
    import math
    from collections import Counter
    docs = [TERM.findall(t) for _, _, t, *_ in pairs]
    df = Counter(w for d in docs for w in set(d))
    idf = {w: math.log((1 + len(docs)) / (1 + n)) + 1 for w, n in df.items()}
    dense = lambda text: np.array([vector(text, idf).get(w, 0.0) for w in idf])
    _, sizes, directions = np.linalg.svd(np.array([dense(t) for _, _, t, *_ in pairs]))
    v = directions[:min(k, int((sizes > 1e-9).sum()))].T
    out = {}
    for i, _, t, q, *_ in [*pairs, *test]:
        a, b = dense(q) @ v, dense(t) @ v
        size = np.linalg.norm(a) * np.linalg.norm(b)
        out[i] = a @ b / size if size > 1e-9 else 0.0
    return out


def test_translations_equal_direct_rounds(spark, shop):
    rows = spark.createDataFrame([(i, q, t, r) for i, _, t, q, r in shop], "id long, q string, t string, relevance double")
    found = {(r["query_word"], r["title_word"]): (r["pairs"], r["probability"]) for r in word_translations(rows, 3).collect()}
    p, n = defaultdict(lambda: 1.0), defaultdict(int)
    for turn in range(3):
        share, total = defaultdict(float), defaultdict(float)
        for _, _, title, query, grade in shop:
            asked = {"", *TERM.findall(query)}
            for t in set(TERM.findall(title)) if grade > 1 else ():
                for q in asked:
                    part = (grade - 1) * p[q, t] / sum(p[x, t] for x in asked)
                    share[q, t] += part
                    total[q] += part
                    n[q, t] += turn == 0
        p = defaultdict(float, {(q, t): s / total[q] for (q, t), s in share.items()})
    assert found == {key: (n[key], pytest.approx(v)) for key, v in p.items() if key[0]}
