"""The pairs table: graded and ungraded query-product pairs with descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ["id", "product_uid", "product_title", "search_term", "relevance",
                "product_description", "is_train"]


def union_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """UNION ALL of graded and ungraded pairs, tagged with ``is_train``.

    Membership comes from the source table, never from a null label.
    """
    return (train.withColumn("is_train", F.lit(True))
            .unionByName(test.withColumn("is_train", F.lit(False)),
                         allowMissingColumns=True))


def join_descriptions(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left equi-join on product_uid; a missing or null description becomes ''.

    Descriptions hold one row per product, so the join never adds rows.
    Catalyst/AQE pick the strategy from runtime sizes (broadcast only under the
    configured threshold) and AQE splits the partitions of hot products.
    """
    desc = descriptions.select("product_uid", "product_description")
    return (pairs.join(desc, "product_uid", "left")
            .withColumn("product_description",
                        F.coalesce(F.col("product_description"), F.lit(""))))


def load_pairs(train: DataFrame, test: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One row per graded and ungraded pair with its description and flag."""
    return join_descriptions(union_pairs(train, test), descriptions).select(*PAIR_COLUMNS)

LOAD_PAIRS_SQL = """
SELECT p.id, p.product_uid, p.product_title, p.search_term, p.relevance,
       coalesce(d.product_description, '') AS product_description, p.is_train
FROM (SELECT id, product_uid, product_title, search_term, relevance, true AS is_train
      FROM train_pairs
      UNION ALL
      SELECT id, product_uid, product_title, search_term, NULL, false FROM test_pairs) p
LEFT JOIN product_descriptions d USING (product_uid)
"""
