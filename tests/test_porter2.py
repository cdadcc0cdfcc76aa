"""Porter2 stems of known English words and the laws of text stemming."""

import pytest
from hypothesis import given, strategies as st

from shelfrank.functions.porter2 import stem, stem_text

# Words and their stems under the published English Snowball algorithm.
KNOWN = {
    "consign": "consign", "consigned": "consign", "consignment": "consign",
    "consistency": "consist", "consolation": "consol", "consolatory": "consolatori",
    "conspicuously": "conspicu", "conspiracy": "conspiraci", "knackeries": "knackeri",
    "kneeling": "kneel", "knightly": "knight", "knitting": "knit", "knives": "knive",
    "ceramic": "ceram", "fencing": "fenc", "hinges": "hing", "inches": "inch",
    "large": "larg", "navy": "navi", "screws": "screw", "shelving": "shelv",
    "valve": "valv", "generously": "generous", "ties": "tie", "cries": "cri",
    "gaps": "gap", "gas": "gas", "hoping": "hope", "hopping": "hop", "agreed": "agre",
    "happily": "happili", "communication": "communic", "skies": "sky", "dying": "die",
    "proceeding": "proceed", "innings": "inning", "paint,": "paint,", "by": "by",
}


@pytest.mark.parametrize("word,expected", sorted(KNOWN.items()))
def test_known_stems(word, expected):
    assert stem(word) == expected


def test_stem_text_lowercases_and_joins_with_single_blanks():
    assert stem_text("  Shelving\tUNITS\n") == "shelv unit"
    assert stem_text("") == ""
    assert stem_text(None) == ""


@given(st.lists(st.text(alphabet="ab'syz éΣ°½", min_size=1, max_size=8), max_size=6))
def test_token_count_is_kept(words):
    text = " ".join(words)
    out = stem_text(text)
    assert len(out.split()) == len(text.split())
    assert "  " not in out and out == out.strip()


def test_a_token_never_stems_to_nothing():
    from shelfrank.functions.porter2 import stem_cached, stem_text
    assert stem_cached("''s") == "''s" == stem_text("''s")
