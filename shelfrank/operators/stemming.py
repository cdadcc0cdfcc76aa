"""Corpus stemming jobs: stemmed pair texts and the token-stem vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import stem_token_udf, stemmed_or_raw, tokens
from shelfrank.operators.features import stemmed_descriptions
from shelfrank.operators.pairs import union_pairs


def stem_corpus(train: DataFrame, test: DataFrame, descriptions: DataFrame) -> DataFrame:
    """id, stemmed_query, stemmed_title, stemmed_description for every pair.

    Descriptions are stemmed once per product before the join, so a product
    shown in many pairs is stemmed once.
    """
    pairs = union_pairs(train, test).select(
        "id", "product_uid",
        stemmed_or_raw(F.col("search_term"), True).alias("stemmed_query"),
        stemmed_or_raw(F.col("product_title"), True).alias("stemmed_title"))
    desc = stemmed_descriptions(descriptions, True).withColumnRenamed("d", "stemmed_description")
    return (pairs.join(desc, "product_uid", "left")
            .select("id", "stemmed_query", "stemmed_title",
                    F.coalesce("stemmed_description", F.lit("")).alias("stemmed_description")))


def stem_vocabulary(train: DataFrame, test: DataFrame, descriptions: DataFrame) -> DataFrame:
    """token, stem, occurrences over all pair texts and each description once.

    Occurrences are counted with a map-side combined aggregation; only the
    distinct tokens reach the stemming UDF.
    """
    pair_text = union_pairs(train, test).select(
        F.explode(F.array("search_term", "product_title")).alias("text"))
    desc_text = descriptions.where(F.col("product_description").isNotNull()) \
        .select(F.col("product_description").alias("text"))
    counts = (pair_text.unionByName(desc_text)
              .select(F.explode(tokens(F.lower(F.col("text")))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.select("token", stem_token_udf(F.col("token")).alias("stem"), "occurrences")
