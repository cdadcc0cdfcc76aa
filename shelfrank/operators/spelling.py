"""Correction of misspelled query words against the catalog's own vocabulary.

Two words one edit apart become equal when each loses one character or none, so
they meet in an equi-join over these shorter forms (a deletion neighbourhood);
only words that share a form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.pairs import union_pairs
from shelfrank.session import materialize

# White space as in ``functions.text.TOKEN_PATTERN``, or a token.
PIECES = r"(?U)([\s\x{1c}-\x{1f}]+|[^\s\x{1c}-\x{1f}]+)"
LEAST_LETTERS = 3


def vocabulary(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """word and weight: the number of products whose titles or description hold it."""
    texts = (pairs.select("product_uid", F.col("product_title").alias("text")).distinct()
             .unionByName(descriptions.select("product_uid", F.col("product_description").alias("text"))))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    return (texts.select("product_uid", F.explode(words).alias("word")).distinct()
            .groupBy("word").agg(F.count("*").alias("weight")))


def shorter_forms(word: Column) -> Column:
    """The word itself and every form of it without one character."""
    cut = F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), cut))


def one_edit(a: Column, b: Column) -> Column:
    """True if one character is inserted, deleted or replaced, or two neighbours are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.char_length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.char_length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.char_length(a) == F.char_length(b)) & swapped)


def corrections(unknown: DataFrame, words: DataFrame) -> DataFrame:
    """unknown and word: the most frequent word one edit away, the smallest of equals."""
    short = unknown.select("unknown", F.explode(shorter_forms(F.col("unknown"))).alias("form"))
    near = (words.where(F.char_length("word") >= LEAST_LETTERS - 1)
            .select("word", "weight", F.explode(shorter_forms(F.col("word"))).alias("form")))
    return (short.join(near, "form").where(one_edit(F.col("unknown"), F.col("word")))
            .groupBy("unknown").agg(F.min_by("word", F.struct(-F.col("weight"), F.col("word"))).alias("word")))


def corrected_queries(train: DataFrame, test: DataFrame, descriptions: DataFrame) -> DataFrame:
    """id, search_term, corrected_term, corrections for every pair.

    A token changes only if it consists of three letters or more, the catalog
    does not know it, and it knows a word one edit away.
    """
    pairs = union_pairs(train, test)
    words = materialize(vocabulary(pairs, descriptions))
    terms = pairs.select("search_term").distinct().withColumn(
        "pieces", F.regexp_extract_all("search_term", F.lit(PIECES)))
    tokens = terms.select("search_term", F.explode(F.array_distinct(F.filter(
        "pieces", lambda p: p.rlike(rf"^\p{{L}}{{{LEAST_LETTERS},}}$")))).alias("token")) \
        .withColumn("unknown", F.lower("token"))
    unknown = tokens.select("unknown").distinct().join(words, F.col("unknown") == F.col("word"), "left_anti")
    found = materialize(corrections(unknown, words))
    changed = tokens.join(found, "unknown").groupBy("search_term").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "word"))).alias("changes"))
    fixed = (pairs.select("id", "search_term").join(changed, "search_term", "left")
             .withColumn("pieces", F.regexp_extract_all("search_term", F.lit(PIECES))))
    new = F.array_join(F.transform("pieces", lambda p: F.coalesce(F.col("changes")[p], p)), "")
    count = F.size(F.filter("pieces", lambda p: F.map_contains_key("changes", p)))
    return fixed.select(
        "id", "search_term", F.when(F.col("changes").isNull(), F.col("search_term")).otherwise(new).alias("corrected_term"),
        F.when(F.col("changes").isNull(), 0).otherwise(count).alias("corrections"))
