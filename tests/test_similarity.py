"""String similarity helpers against plain statements of their definitions."""

import difflib

from hypothesis import given, settings, strategies as st

from shelfrank.functions.similarity import (
    character_places, lcs_length, sequence_ratio, token_sort_norm, token_sort_ratio,
)


def lcs_by_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=200)
@given(st.text(alphabet="abcde ", max_size=30), st.text(alphabet="abcde ", max_size=60))
def test_bit_parallel_lcs_equals_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_by_table(a, b)
    assert lcs_length(a, b, character_places(b)) == lcs_length(b, a)


def test_token_sort_normalization():
    assert token_sort_norm("Drill, Cordless—18V°") == "18v cordless drill"
    assert token_sort_norm("½ inch") == "inch"


def test_token_sort_ratio_cases():
    assert token_sort_ratio("drill", "drill") == 100
    assert token_sort_ratio("power drill", "drill power") == 100
    assert token_sort_ratio("", "drill") == 0
    assert token_sort_ratio("", "") == 100
    assert token_sort_ratio("red paint", "Exterior red paint") == 67


@given(st.text(max_size=40), st.text(max_size=300))
def test_sequence_ratio_is_the_standard_ratcliff_obershelp(a, b):
    assert sequence_ratio(a, b) == difflib.SequenceMatcher(None, a, b).ratio()
