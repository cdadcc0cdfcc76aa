"""Input checks: row counts, null and repeated keys, coverage of pairs.

Each check is one aggregation per table; coverage joins the pairs once to a
per-product flag table built by a single grouped union, instead of one join
per condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.attributes import is_brand, usable_value

TABLE_KEYS = {
    "train_pairs": "id", "test_pairs": "id",
    "product_descriptions": "product_uid", "product_attributes": "product_uid",
}


def table_checks(name: str, table: DataFrame) -> tuple:
    """(table_name, rows, null_keys, repeated_keys, duplicate_rows) of one input.

    Three aggregations, each reduced to one number: a row count with null
    keys, a grouped count of repeated keys, and a count of distinct rows.
    """
    key = TABLE_KEYS[name]
    basic = table.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys")).first()
    repeated = (table.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n")).where("n > 1").count())
    distinct_rows = table.distinct().count()
    return (name, basic["rows"], basic["null_keys"], repeated, basic["rows"] - distinct_rows)


VALIDATION_SCHEMA = ("table_name string, rows bigint, null_keys bigint, "
                     "repeated_keys bigint, duplicate_rows bigint")


def input_validation(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [table_checks(name, tables[name]) for name in TABLE_KEYS]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def product_flags(descriptions: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per product: has_description, has_brand, has_attributes."""
    desc = descriptions.where(F.col("product_description").isNotNull()
                              & (F.col("product_description") != "")) \
        .select("product_uid", F.lit(1).alias("d"), F.lit(0).alias("b"), F.lit(0).alias("a"))
    keyed = attributes.where(F.col("product_uid").isNotNull())
    brand = keyed.where(is_brand(F.col("name")) & usable_value(F.col("value"))) \
        .select("product_uid", F.lit(0).alias("d"), F.lit(1).alias("b"), F.lit(0).alias("a"))
    anyattr = keyed.select("product_uid", F.lit(0).alias("d"), F.lit(0).alias("b"),
                           F.lit(1).alias("a"))
    return (desc.unionByName(brand).unionByName(anyattr).groupBy("product_uid")
            .agg(F.max("d").alias("has_description"), F.max("b").alias("has_brand"),
                 F.max("a").alias("has_attributes")))


def pair_coverage(train: DataFrame, test: DataFrame, descriptions: DataFrame,
                  attributes: DataFrame) -> DataFrame:
    pairs = (train.select(F.lit("train_pairs").alias("table_name"), "product_uid")
             .unionByName(test.select(F.lit("test_pairs").alias("table_name"),
                                      "product_uid")))
    joined = pairs.join(product_flags(descriptions, attributes), "product_uid", "left")

    def missing(flag):
        return F.count(F.when(F.coalesce(F.col(flag), F.lit(0)) == 0, 1))

    return (joined.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 missing("has_description").alias("no_description"),
                 missing("has_brand").alias("no_brand"),
                 missing("has_attributes").alias("no_attributes"),
                 F.count_distinct("product_uid").alias("products"))
            .orderBy("table_name"))


PAIR_COVERAGE_SQL = """
WITH flags AS (
  SELECT product_uid, max(d) AS has_description, max(b) AS has_brand, max(a) AS has_attributes
  FROM (
    SELECT product_uid, 1 AS d, 0 AS b, 0 AS a FROM product_descriptions
      WHERE product_description IS NOT NULL AND product_description <> ''
    UNION ALL
    SELECT product_uid, 0, 1, 0 FROM product_attributes
      WHERE product_uid IS NOT NULL AND name = 'MFG Brand Name'
        AND value IS NOT NULL AND value NOT IN ('', 'N/A')
    UNION ALL
    SELECT product_uid, 0, 0, 1 FROM product_attributes WHERE product_uid IS NOT NULL
  ) GROUP BY product_uid),
pairs AS (
  SELECT 'train_pairs' AS table_name, product_uid FROM train_pairs
  UNION ALL SELECT 'test_pairs', product_uid FROM test_pairs)
SELECT table_name, count(*) AS pairs,
       count(*) FILTER (WHERE coalesce(has_description, 0) = 0) AS no_description,
       count(*) FILTER (WHERE coalesce(has_brand, 0) = 0) AS no_brand,
       count(*) FILTER (WHERE coalesce(has_attributes, 0) = 0) AS no_attributes,
       count(DISTINCT product_uid) AS products
FROM pairs LEFT JOIN flags USING (product_uid)
GROUP BY table_name ORDER BY table_name
"""

INPUT_VALIDATION_SQL = """
SELECT 'train_pairs' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT id FROM train_pairs WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_pairs)) AS duplicate_rows
FROM train_pairs
UNION ALL
SELECT 'test_pairs', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM test_pairs WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM test_pairs))
FROM test_pairs
UNION ALL
SELECT 'product_descriptions', count(*), count(*) FILTER (WHERE product_uid IS NULL),
       (SELECT count(*) FROM (SELECT product_uid FROM product_descriptions
                              WHERE product_uid IS NOT NULL
                              GROUP BY product_uid HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_descriptions))
FROM product_descriptions
UNION ALL
SELECT 'product_attributes', count(*), count(*) FILTER (WHERE product_uid IS NULL),
       (SELECT count(*) FROM (SELECT product_uid FROM product_attributes
                              WHERE product_uid IS NOT NULL
                              GROUP BY product_uid HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_attributes))
FROM product_attributes
"""
