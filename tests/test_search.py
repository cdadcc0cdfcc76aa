"""Catalog search and spelling correction against direct computations over made-up products."""

import math
import random
import re
from collections import Counter

import pytest
from shelfrank.operators.spelling import corrected_queries
from tests.fixtures import frames

WORDS = "steel brass drill paint lamp hinge valve saw red blue cord plate bolt wood glue".split()


@pytest.fixture(scope="module")
def shop(spark):
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=n))
    pairs = [(i, i % 90, some(draw.randint(1, 5)), some(draw.randint(1, 3)), 2.0) for i in range(300)]
    pairs += [(900, 7, "½½ ²x paint", "½½ steel", 1.0), (901, 95, "", "nothing known", 1.0)]
    descriptions = [(p, None if p % 11 == 0 else some(draw.randint(0, 30))) for p in range(5, 120)]
    return pairs, descriptions


def brute_force(pairs, descriptions, k=10, k1=1.2, b=0.75):
    title = {p: t for _, p, t, *_ in sorted(pairs, reverse=True)}
    text = dict(descriptions)
    find = re.compile(r"[^\W]{2,}").findall
    docs = {p: Counter(find(f"{title.get(p, '')} {text.get(p) or ''}".lower())) for p in {*title, *text}}
    df = Counter(t for d in docs.values() for t in d)
    mean, n, rows = sum(d.total() for d in docs.values()) / len(docs), len(docs), set()
    for query in {q for _, _, _, q, *_ in pairs}:
        scores = []
        for p, d in docs.items():
            score = round(sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * d[t] * (k1 + 1)
                              / (d[t] + k1 * (1 - b + b * d.total() / mean)) for t in sorted(set(find(query)))), 6)
            scores += [(-score, p)] if score > 0 else []
        rows |= {(query, i, p, -s) for i, (s, p) in enumerate(sorted(scores)[:k], 1)}
    return rows


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet} | \
        {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_corrections_equal_brute_force(spark, shop):
    pairs, descriptions = shop
    asked = ["Stele  plaet\tlamp", "DRLL ", "dril1 sawx", "hinge hing", "aw", "rde bleu boltt", " zzzz", "", "gleu glue"]
    extra = [(1000 + i, 1, "Éclair paint", q, 1.0) for i, q in enumerate([*asked, "eclair éclairs"])]
    train, test, desc, _ = frames(spark, pairs, [p[:4] for p in extra], descriptions)
    weight = Counter()
    for p in {p for _, p, *_ in [*pairs, *extra]} | {p for p, _ in descriptions}:
        texts = [t for _, own, t, *_ in [*pairs, *extra] if own == p] + [d or "" for own, d in descriptions if own == p]
        weight.update({w for t in texts for w in re.findall(r"[^\W\d_]+", t.lower())})
    alphabet = {c for w in weight for c in w}

    def fix(token):
        low = token.lower()
        if not re.fullmatch(r"[^\W\d_]{3,}", token) or low in weight:
            return token
        return min(edits(low, alphabet) & set(weight), key=lambda w: (-weight[w], w), default=token)

    wanted = {}
    for i, _, _, query, *_ in [*pairs, *extra]:
        pieces = re.findall(r"\s+|\S+", query)
        wanted[i] = query, "".join(map(fix, pieces)), sum(fix(p) != p for p in pieces)
    rows = corrected_queries(train, test, desc).collect()
    assert {r["id"]: tuple(r)[1:] for r in rows} == wanted and len(rows) == len(wanted)
    assert sum(w[2] for w in wanted.values()) > 8
