"""Catalog attributes: per-product brand, material and color values.

The attribute table is an entity-attribute-value table with heavy skew (brand
and bullet rows dominate).  Only the rows that can feed a feature reach the
stemming UDF, and the reduction to one row per product is a single
hash aggregation with map-side combining, so a product with very many rows is
pre-aggregated on every mapper before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import stem_text_udf

BRAND_NAME = "MFG Brand Name"
MISSING_VALUES = ("", "N/A")


def usable_value(value) -> F.Column:
    return value.isNotNull() & ~value.isin(*MISSING_VALUES)


def is_brand(name) -> F.Column:
    return name == F.lit(BRAND_NAME)


def is_material(name) -> F.Column:
    return F.lower(name).contains("material")


def is_color(name) -> F.Column:
    return F.lower(name).contains("color")


def product_attribute_values(attributes: DataFrame) -> DataFrame:
    """One row per product: distinct stemmed brand, material and color values.

    Values are lowercased and Porter2-stemmed token by token whatever the
    query stemming is; arrays are sorted by code point, empty when absent.
    """
    keyed = attributes.where(F.col("product_uid").isNotNull())
    name = F.col("name")
    relevant = (keyed
                .where(name.isNotNull() & usable_value(F.col("value"))
                       & (is_brand(name) | is_material(name) | is_color(name)))
                .select("product_uid",
                        is_brand(name).alias("b"), is_material(name).alias("m"),
                        is_color(name).alias("c"),
                        stem_text_udf(F.col("value")).alias("v")))
    every_product = keyed.select(
        "product_uid", F.lit(False).alias("b"), F.lit(False).alias("m"),
        F.lit(False).alias("c"), F.lit(None).cast("string").alias("v"))

    # Blank stems are dropped inside the aggregate: a filter on the UDF's
    # output would be pushed below it and evaluate the stemmer twice.
    def values(flag):
        return F.array_sort(F.collect_set(F.when(F.col(flag) & (F.col("v") != ""), F.col("v"))))

    return (every_product.unionByName(relevant)
            .groupBy("product_uid")
            .agg(values("b").alias("brands"), values("m").alias("materials"),
                 values("c").alias("colors")))


def attach_attributes(pairs: DataFrame, attribute_values: DataFrame) -> DataFrame:
    """Left-join the per-product arrays; products without rows get empty arrays.

    The right side has one row per product, so several attribute rows never
    multiply pairs.
    """
    empty = F.array().cast("array<string>")
    return (pairs.join(attribute_values, "product_uid", "left")
            .withColumn("brands", F.coalesce("brands", empty))
            .withColumn("materials", F.coalesce("materials", empty))
            .withColumn("colors", F.coalesce("colors", empty)))


def split_quarantine(attributes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together every row once."""
    reason = (F.when(F.col("product_uid").isNull(), F.lit("no_product"))
              .when(F.col("name").isNull(), F.lit("no_name")))
    tagged = attributes.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def top_brands(attributes: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most frequent raw brand values, ties by value."""
    counted = (attributes
               .where(is_brand(F.col("name")) & F.col("value").isNotNull()
                      & (F.col("value") != "N/A"))
               .groupBy(F.col("value").alias("brand")).count())
    # Top-k: Spark plans TakeOrderedAndProject, a per-partition heap, so the
    # counts are never globally sorted.
    top = counted.orderBy(F.desc("count"), F.asc("brand")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("brand"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "brand", "count")

ATTRIBUTE_QUARANTINE_SQL = """
SELECT product_uid, name, value,
       CASE WHEN product_uid IS NULL THEN 'no_product' ELSE 'no_name' END AS reason
FROM product_attributes
WHERE product_uid IS NULL OR name IS NULL
"""

TOP_BRANDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, brand) AS INTEGER) AS rank, brand, count
FROM (SELECT value AS brand, count(*) AS count FROM product_attributes
      WHERE name = 'MFG Brand Name' AND value IS NOT NULL AND value <> 'N/A'
      GROUP BY value)
ORDER BY count DESC, brand
LIMIT 6
"""
