"""Which title words answer each query word, learned from graded pairs.

The word model of machine translation (IBM model 1, Brown et al. 1993): each
title word of a pair is explained by the query's words, or by none of them, and
words that often explain each other draw more of the next round's weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.session import materialize

WORDS = ["query_word", "title_word"]


def word_translations(pairs: DataFrame, rounds: int = 5) -> DataFrame:
    """query_word, title_word, pairs and probability for every two words that share a relevant pair.

    ``pairs`` has id, q, t and relevance; a pair weighs its relevance above 1.
    The empty query word takes what no word explains and is left out of the result.
    """
    words = lambda text: F.array_distinct(terms(F.col(text)))
    meetings = materialize(
        pairs.where(F.col("relevance") > 1)
        .select("id", (F.col("relevance") - 1).alias("weight"), words("t").alias("title_words"),
                F.explode(F.concat(F.array(F.lit("")), words("q"))).alias("query_word"))
        .select("id", "weight", "query_word", F.explode("title_words").alias("title_word")))
    explained = Window.partitionBy("id", "title_word")
    of_word = lambda table: materialize(table.groupBy("query_word").agg(F.sum("share").alias("total")))
    known = meetings.withColumn("probability", F.lit(1.0))
    for _ in range(rounds):
        shares = materialize(
            known.withColumn("share", F.col("weight") * F.col("probability") / F.sum("probability").over(explained))
            .groupBy(*WORDS).agg(F.sum("share").alias("share"), F.count("*").alias("pairs")))
        found = materialize(shares.join(of_word(shares), "query_word")
                            .select(*WORDS, "pairs", (F.col("share") / F.col("total")).alias("probability")))
        known = meetings.join(found.drop("pairs"), WORDS)
    return found.where(F.col("query_word") != "")
