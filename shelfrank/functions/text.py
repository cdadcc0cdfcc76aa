"""Column expressions for tokenizing and matching search text.

Everything here builds JVM-side expressions (regex, higher-order array
functions), so feature columns stay inside Spark's code generation and never
round-trip through Python.  Stemming is the exception: it is a vectorized
Arrow UDF over whole texts, with a per-worker memo of token stems.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.porter2 import stem_cached, stem_text

# Maximal runs of characters that are not white space, with white space as
# Python's str.split() defines it: Java's Unicode \s plus the four
# information-separator controls U+001C..U+001F.
TOKEN_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"
# A decimal digit of any script, or one of the Latin-1 superscript digits.
DIGIT_PATTERN = r"[\p{Nd}¹²³]"
# TF-IDF terms: runs of two or more word characters (letters, any number
# character such as ½ or ², underscore).
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Material words matched against the material attribute (18 words).
MATERIALS = (
    "aluminum", "bamboo", "brass", "ceramic", "composite", "copper", "fiberglass",
    "glass", "mdf", "metal", "nylon", "plastic", "polyester", "rubber", "steel",
    "stone", "vinyl", "wood",
)
# Unit words matched as whole query tokens (17 words).
UNITS = (
    "cm", "feet", "ft", "gallon", "in", "inch", "inches", "lbs", "liter", "litre",
    "m", "ml", "mm", "oz", "pound", "quart", "yard",
)
# Color words matched as substrings of query and color attribute (21 words).
COLORS = (
    "beige", "black", "blue", "bronze", "brown", "charcoal", "gold", "gray",
    "green", "grey", "ivory", "maroon", "navy", "orange", "pink", "red", "silver",
    "tan", "teal", "white", "yellow",
)
# Product-category keywords: paint, power tools, plumbing, lighting (15 words).
CATEGORY_KEYWORDS = {
    "paint": ("paint", "primer", "stain"),
    "power_tools": ("drill", "router", "sander", "saw"),
    "plumbing": ("faucet", "pipe", "toilet", "valve"),
    "lighting": ("bulb", "fixture", "lamp", "light"),
}


def lexicon(words) -> Column:
    """A literal array column of the given words."""
    return F.array(*[F.lit(w) for w in words])


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters; empty array for '' or null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def terms(text: Column) -> Column:
    """Lowercased TF-IDF terms of a text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0),
                      F.array().cast("array<string>"))


def has_digit(word: Column) -> Column:
    return word.rlike(DIGIT_PATTERN)


def hits(words: Column, text: Column) -> Column:
    """How many elements of ``words`` (repeats counted) occur inside ``text``."""
    return F.size(F.filter(words, lambda w: text.contains(w)))


def bigrams(words: Column) -> Column:
    """Adjacent-token pairs, encoded as 'a b' (tokens hold no white space)."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n),
                      lambda a, b: F.concat(a, F.lit(" "), b))


@F.pandas_udf(T.StringType())
def stem_text_udf(texts: pd.Series) -> pd.Series:
    """Lowercase, split on white space, Porter2-stem each token, join with ' '."""
    return texts.map(stem_text, na_action="ignore").fillna("")


@F.pandas_udf(T.StringType())
def stem_token_udf(words: pd.Series) -> pd.Series:
    """Porter2 stem of each (already lowercased) token."""
    return words.map(stem_cached)


def stemmed_or_raw(text: Column, stem: bool) -> Column:
    """The text stemmed token by token, or unchanged; null becomes ''."""
    text = F.coalesce(text, F.lit(""))
    return stem_text_udf(text) if stem else text
