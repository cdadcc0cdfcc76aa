"""Small hand-built inputs shared by the tests."""

from pyspark.sql import SparkSession

from shelfrank.sources.tables import SCHEMAS

# Four graded-looking pairs; the fourth is an ungraded pair that happens to
# carry a label, so membership must come from the table, not the label.
FOUR_PAIRS = [
    (1, 10, "Exterior red paint", "red paint", 2.5),
    (2, 11, "Aluminum ladder 12 ft", "12 ft ladder", 2.8),
    (3, 12, "Cordless power drill", "power drill", 3.0),
]
FOUR_TEST = [(4, 13, "Cabinet door hinge", "cabinet hinge")]
FOUR_DESCRIPTIONS = [
    (10, "Weatherproof exterior paint"),
    (11, "12 ft multi use aluminum ladder"),
    (12, "Cordless brushless drill driver"),
    (13, "Heavy duty cabinet hinge for doors"),
]


def frames(spark: SparkSession, train, test, descriptions, attributes=()):
    return (spark.createDataFrame(list(train), SCHEMAS["train_pairs"]),
            spark.createDataFrame(list(test), SCHEMAS["test_pairs"]),
            spark.createDataFrame(list(descriptions), SCHEMAS["product_descriptions"]),
            spark.createDataFrame(list(attributes), SCHEMAS["product_attributes"]))


def four_pairs(spark):
    return frames(spark, FOUR_PAIRS, FOUR_TEST, FOUR_DESCRIPTIONS)
