"""String-similarity scores that Spark SQL cannot express.

Two per-pair helpers, evaluated in one vectorized Arrow UDF:

* token-sort ratio (0-100): both texts are normalized (code points 128-255
  deleted, non-word characters blanked, lowercased, tokens sorted), then scored
  ``round(100 * 2 * LCS / (len a + len b))``.  The longest common subsequence
  uses the bit-parallel recurrence of Allison-Dix / Hyyrö (2004), one big-int
  step per character of the query; the places of each character of the other text
  are found once for all its queries.
* Ratcliff/Obershelp ratio (0-1) of the lowercased texts, from the standard
  library's ``difflib.SequenceMatcher`` with its junk heuristic on.  The
  matcher indexes its second text once; consecutive rows showing the same
  description reuse that index.
"""

from __future__ import annotations

import difflib
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HIGH_LATIN1 = {c: None for c in range(128, 256)}
_NON_WORD = re.compile(r"\W", re.UNICODE)


def token_sort_norm(text: str) -> str:
    text = _NON_WORD.sub(" ", text.translate(_HIGH_LATIN1)).lower()
    return " ".join(sorted(text.split()))


def character_places(text: str) -> dict[str, int]:
    """For each character of a text the places where it stands, as the bits of a number."""
    places: dict[str, int] = {}
    bit = 1
    for ch in text:
        places[ch] = places.get(ch, 0) | bit
        bit <<= 1
    return places


def lcs_length(a: str, b: str, places: dict[str, int] | None = None) -> int:
    """Length of the longest common subsequence; ``places`` are those of ``b``, where known."""
    if not b:
        return 0
    if places is None:
        places = character_places(b)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        if ch in places:
            u = v & places[ch]
            v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def normalized_ratio(a: str, b: str, places: dict[str, int] | None = None) -> int:
    """Token-sort ratio of two texts already passed through ``token_sort_norm``."""
    if a == b:
        return 100
    if not a or not b:
        return 0
    return round(200 * lcs_length(a, b, places) / (len(a) + len(b)))


def token_sort_ratio(x: str, y: str) -> int:
    return normalized_ratio(token_sort_norm(x or ""), token_sort_norm(y or ""))


def sequence_ratio(a: str, b: str, matcher: difflib.SequenceMatcher | None = None) -> float:
    """Ratcliff/Obershelp similarity of ``a`` against ``b`` (asymmetric)."""
    m = matcher or difflib.SequenceMatcher(None)
    if m.b is not b:
        m.set_seq2(b)
    m.set_seq1(a)
    return m.ratio()


class _SequenceScorer:
    """Keeps the matcher of the last second text, so repeats skip re-indexing."""

    def __init__(self):
        self.matcher = difflib.SequenceMatcher(None)
        self.last_b: str | None = None

    def __call__(self, a: str, b: str) -> float:
        if b != self.last_b:
            self.matcher.set_seq2(b)
            self.last_b = b
        self.matcher.set_seq1(a)
        return self.matcher.ratio()


SIMILARITY_FIELDS = {
    "fuzzy": [("fuzzy_title", T.IntegerType()), ("fuzzy_description", T.IntegerType())],
    "edit_distance": [("edit_distance_title", T.DoubleType()),
                      ("edit_distance_description", T.DoubleType())],
}


def similarity_udf(families):
    """Arrow UDF (q, t, d) -> struct of the requested similarity columns."""
    families = [f for f in SIMILARITY_FIELDS if f in families]
    schema = T.StructType([T.StructField(n, dt) for f in families
                           for n, dt in SIMILARITY_FIELDS[f]])

    def score(q: pd.Series, t: pd.Series, d: pd.Series) -> pd.DataFrame:
        q = q.fillna("")
        t = t.fillna("")
        d = d.fillna("")
        out = {}
        if "fuzzy" in families:
            # Each distinct text of the batch is normalized once: a description
            # is shared by all pairs of its product, a query by its repeats.
            norms: dict[str, str] = {}

            def norm(text):
                if text not in norms:
                    norms[text] = token_sort_norm(text)
                return norms[text]

            def ratios(texts):
                last, places = None, {}
                for a, b in zip(q, texts):
                    if b != last:
                        last, places = b, character_places(norm(b))
                    yield normalized_ratio(norm(a), norm(b), places)

            out["fuzzy_title"], out["fuzzy_description"] = list(ratios(t)), list(ratios(d))
        if "edit_distance" in families:
            title_scorer, desc_scorer = _SequenceScorer(), _SequenceScorer()
            ql = [a.lower() for a in q]
            out["edit_distance_title"] = [title_scorer(a, b.lower()) for a, b in zip(ql, t)]
            out["edit_distance_description"] = [desc_scorer(a, b.lower())
                                                for a, b in zip(ql, d)]
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return F.pandas_udf(score, schema)
