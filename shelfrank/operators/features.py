"""Query-product match features, one family at a time.

A family is a named group of one or two numeric columns computed per pair from
the query ``q``, title ``t`` and description ``d`` (stemmed or raw) and, for
three families, from the product's stemmed attribute values.  Thirteen
families are pure column expressions over token arrays; TF-IDF needs fitted
state (see ``tfidf``) and the two string-similarity families run as one Arrow
UDF (see ``similarity``).

Token arrays of query and title are projected once (``q_tok``, ``t_tok``) so the
family expressions share them instead of re-splitting the texts.  A description is
long and joined with every pair of its product, so it brings no arrays: its words
are looked up in ``d_low``, the text itself with single blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import (
    CATEGORY_KEYWORDS, COLORS, MATERIALS, UNITS, bigrams, has_digit, hits,
    lexicon, stemmed_or_raw, tokens,
)
from shelfrank.operators.pairs import union_pairs

# Family name -> its output columns, in the canonical family order.
FAMILY_COLUMNS: dict[str, list[str]] = {
    "query_length": ["query_length"],
    "common_words": ["title_overlap", "description_overlap"],
    "brand_match": ["brand_match"],
    "tfidf_similarity": ["tfidf_similarity"],
    "query_has_number": ["query_has_number"],
    "unit_match": ["unit_match"],
    "initial_term_match": ["initial_term_match"],
    "material_match": ["material_match"],
    "color_match": ["color_match"],
    "jaccard": ["jaccard_title", "jaccard_description"],
    "bigram_overlap": ["bigram_overlap_title", "bigram_overlap_description"],
    "fuzzy": ["fuzzy_title", "fuzzy_description"],
    "edit_distance": ["edit_distance_title", "edit_distance_description"],
    "numeric_unit_consistency": ["numeric_unit_consistency"],
    "query_category_match": ["query_category_match"],
}
ALL_FAMILIES = list(FAMILY_COLUMNS)
ATTRIBUTE_FAMILIES = {"brand_match", "material_match", "color_match"}
PYTHON_FAMILIES = {"fuzzy", "edit_distance"}
# Families that read the product description.
DESCRIPTION_FAMILIES = {
    "common_words", "tfidf_similarity", "unit_match", "jaccard", "bigram_overlap",
    "fuzzy", "edit_distance", "numeric_unit_consistency",
}


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over the session's shuffle partitions.

    Used ahead of per-row Python work (stemming, string similarity), whose cost
    is CPU per row rather than bytes: the input's file splits may be few and
    large, and the work should reach every core.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def stemmed_descriptions(descriptions: DataFrame, stem: bool) -> DataFrame:
    """Descriptions keyed by product, stemmed once per product (not per pair).

    Before stemming, descriptions are hash-partitioned by product_uid (one row
    per product, so evenly); a sort-merge join with the pairs on product_uid
    then reuses that partitioning instead of shuffling the stemmed text again.
    """
    if stem:
        descriptions = spread(descriptions, "product_uid")
    return descriptions.select(
        "product_uid", stemmed_or_raw(F.col("product_description"), stem).alias("d"))


def stemmed_pairs(train: DataFrame, test: DataFrame, stem: bool) -> DataFrame:
    """id, product_uid, is_train, relevance, q, t for every pair (no description)."""
    return union_pairs(train, test).select(
        "id", "product_uid", "is_train", "relevance",
        stemmed_or_raw(F.col("search_term"), stem).alias("q"),
        stemmed_or_raw(F.col("product_title"), stem).alias("t"))


def with_description_text(pairs: DataFrame, descriptions: DataFrame | None) -> DataFrame:
    """Attach ``d`` (per-product text, '' when missing or null) to each pair.

    Any ``d_*`` columns already derived per product (see ``description_words``)
    come along, with their values of an empty text for products without a row.
    """
    if descriptions is None:
        return pairs.withColumn("d", F.lit(""))
    derived = [c for c in descriptions.columns if c in DESCRIPTION_WORDS]
    joined = pairs.join(descriptions.select("product_uid", "d", *derived), "product_uid", "left")
    return joined.withColumns({"d": F.coalesce(F.col("d"), F.lit("")),
                               **{c: F.coalesce(F.col(c), DESCRIPTION_WORDS[c](F.lit(""))) for c in derived}})


def pair_texts(train: DataFrame, test: DataFrame, descriptions: DataFrame | None,
               stem: bool) -> DataFrame:
    """id, product_uid, is_train, relevance, q, t, d for every pair.

    ``d`` is '' when the product has no description row or a null one, or
    when ``descriptions`` is None (families that ignore the description).
    """
    desc = None if descriptions is None else stemmed_descriptions(descriptions, stem)
    return with_description_text(stemmed_pairs(train, test, stem), desc)


def _within_blanks(words: Column) -> Column:
    """Words, which hold no white space, as one text with a blank around each."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _is_number_or_unit(word: Column) -> Column:
    return has_digit(word) | F.array_contains(lexicon(UNITS), word)


# What families read of a description besides its text: its lowercased words in order,
# the number of different ones, and its numbers and units.
DESCRIPTION_WORDS = {
    "d_low": lambda d: _within_blanks(tokens(F.lower(d))),
    "d_words": lambda d: F.size(F.array_distinct(tokens(F.lower(d)))),
    "d_numbers": lambda d: F.array_distinct(F.filter(tokens(d), _is_number_or_unit)),
}
READ_OF_DESCRIPTION = {"jaccard": ["d_low", "d_words"], "bigram_overlap": ["d_low"],
                       "numeric_unit_consistency": ["d_numbers"]}


def description_words(descriptions: DataFrame, families=()) -> DataFrame:
    """Add what the families read of ``d`` (see ``DESCRIPTION_WORDS``).

    Derived once per product before the pair join, so a product shown in many
    pairs has its description tokenized once, not once per pair.
    """
    names = dict.fromkeys(c for f in families for c in READ_OF_DESCRIPTION.get(f, ()))
    return descriptions.select("*", *[DESCRIPTION_WORDS[c](F.col("d")).alias(c) for c in names])


def with_tokens(texts: DataFrame, families=()) -> DataFrame:
    """Add the token arrays of q and t, and what the families share.

    Jaccard reads the distinct lowercased tokens (``x_set``) and bigram overlap
    the lowercased bigrams (``x_bi``).  They are projected here, once per row,
    rather than inside the family expressions: Spark cannot share repeated
    higher-order functions within one expression, and it keeps a projection
    that is read more than once apart instead of inlining it.

    What is read of the description is derived here only when it did not arrive
    with the description (``description_words``).
    """
    if not any(c in texts.columns for c in DESCRIPTION_WORDS):
        texts = description_words(texts, families)
    out = texts.select("*", *[tokens(F.col(x)).alias(f"{x}_tok") for x in ("q", "t")])
    shared = []
    if "jaccard" in families:
        shared += [F.array_distinct(F.col(f"{x}_low")).alias(f"{x}_set") for x in ("q", "t")]
    if "bigram_overlap" in families:
        shared += [bigrams(F.col(f"{x}_low")).alias(f"{x}_bi") for x in ("q", "t")]
    if not shared:
        return out
    lowered = out.select("*", *[tokens(F.lower(F.col(x))).alias(f"{x}_low") for x in ("q", "t")])
    return lowered.select("*", *shared).drop("q_low", "t_low")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def _jaccard(shared: Column, a: Column, b: Column) -> Column:
    """|A & B| / |A | B| from the three counts of distinct tokens; 0 when both are empty."""
    union = a + b - shared
    return F.when(union == 0, F.lit(0.0)).otherwise(shared / union)


def _found(words: Column, text: Column) -> Column:
    """How many of ``words``, each one or more tokens, stand in a text from ``_within_blanks``."""
    return F.size(F.filter(words, lambda w: text.contains(F.concat(F.lit(" "), w, F.lit(" ")))))


def family_columns(family: str) -> dict[str, Column]:
    """Column expressions of one JVM-side family over the columns of ``with_tokens``."""
    q, t, d = F.col("q"), F.col("t"), F.col("d")
    Q, T = F.col("q_tok"), F.col("t_tok")
    units = lexicon(UNITS)
    if family == "query_length":
        return {"query_length": F.size(Q)}
    if family == "common_words":
        return {"title_overlap": hits(Q, t), "description_overlap": hits(Q, d)}
    if family == "brand_match":
        best = F.array_max(F.transform(F.col("brands"), lambda b: hits(Q, b)))
        return {"brand_match": F.coalesce(best, F.lit(0))}
    if family == "query_has_number":
        return {"query_has_number": F.size(F.filter(Q, has_digit))}
    if family == "unit_match":
        # A unit holds no blank, so "inside t + ' ' + d" is "inside t or d".
        found = F.exists(Q, lambda w: F.array_contains(units, w)
                         & (t.contains(w) | d.contains(w)))
        return {"unit_match": _flag(found)}
    if family == "initial_term_match":
        return {"initial_term_match": hits(F.slice(Q, 1, 2), t)}
    if family == "material_match":
        mats = F.col("materials")
        found = F.exists(Q, lambda w: F.array_contains(lexicon(MATERIALS), w)
                         & F.exists(mats, lambda v: v.contains(w)))
        return {"material_match": _flag(found)}
    if family == "color_match":
        cols = F.col("colors")
        found = F.exists(lexicon(COLORS), lambda c: q.contains(c)
                         & F.exists(cols, lambda v: v.contains(c)))
        return {"color_match": _flag(found)}
    if family == "jaccard":
        qs, ts = F.col("q_set"), F.col("t_set")
        return {"jaccard_title": _jaccard(F.size(F.array_intersect(qs, ts)), F.size(qs), F.size(ts)),
                "jaccard_description": _jaccard(_found(qs, F.col("d_low")), F.size(qs), F.col("d_words"))}
    if family == "bigram_overlap":
        qb, tb = F.col("q_bi"), F.col("t_bi")
        return {"bigram_overlap_title": F.size(F.array_intersect(qb, tb)),
                "bigram_overlap_description": _found(F.array_distinct(qb), F.col("d_low"))}
    if family == "numeric_unit_consistency":
        shared = F.array_intersect(Q, F.concat(T, F.col("d_numbers")))
        return {"numeric_unit_consistency": F.size(F.filter(shared, _is_number_or_unit)).cast("double")}
    if family == "query_category_match":
        words = [w for group in CATEGORY_KEYWORDS.values() for w in group]
        found = F.exists(lexicon(words), lambda k: F.lower(q).contains(k))
        return {"query_category_match": _flag(found)}
    raise ValueError(f"not a column-expression family: {family}")

# Token counts do not change under stemming, so one statement covers both
# variants.  The class is Python's white space: RE2's \s, \v, U+001C..U+001F,
# U+0085 and the Unicode separators.
QUERY_LENGTH_SQL = r"""
SELECT id,
       CAST(len(regexp_extract_all(search_term,
            '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS INTEGER) AS query_length
FROM (SELECT id, search_term FROM train_pairs
      UNION ALL SELECT id, search_term FROM test_pairs)
"""
