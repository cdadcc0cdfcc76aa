"""Statistics that compare pairs with each other: feature drift and grades of the same query."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import materialize

#: Running counts are taken within so many parts of each unit, and over the parts.
PARTS = 100


def feature_drift(matrix: DataFrame, features: list[str]) -> DataFrame:
    """feature, train_mean, test_mean and ks, the two-sample Kolmogorov-Smirnov distance.

    ``matrix`` has ``is_train`` and the columns ``features``.  Only counts of
    different values, rounded to six decimals, are sorted, and no task sees all
    values of a feature.
    """
    values = matrix.select("is_train", *[F.round(F.col(c).cast("double"), 6).alias(c) for c in features]) \
        .unpivot("is_train", features, "feature", "value")
    counts = materialize(
        values.groupBy("feature", "value").agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"))
        .withColumn("part", F.floor(F.col("value") * PARTS)))
    parts = counts.groupBy("feature", "part").agg(
        *[F.sum(c).alias(c) for c in ("train", "test")],
        *[F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in ("train", "test")])
    every = Window.partitionBy("feature")
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = materialize(parts.select(
        "feature", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("train", "test")],
        *[F.sum(c).over(every).alias(f"{c}_rows") for c in ("train", "test")],
        *[F.sum(f"{c}_sum").over(every).alias(f"{c}_total") for c in ("train", "test")]))
    within = Window.partitionBy("feature", "part").orderBy("value")
    share = lambda c: (F.col(f"{c}_before") + F.sum(c).over(within)) / F.col(f"{c}_rows")
    return (counts.join(totals, ["feature", "part"]).withColumn("gap", F.abs(share("train") - share("test")))
            .groupBy("feature").agg(
                *[(F.first(f"{c}_total") / F.first(f"{c}_rows")).alias(f"{c}_mean") for c in ("train", "test")],
                F.max("gap").alias("ks"))
            .orderBy(F.desc("ks"), "feature"))


def query_mean_relevance(pairs: DataFrame) -> DataFrame:
    """id, graded, query_mean_relevance: the mean grade of the query's other graded pairs.

    ``pairs`` has ``id``, ``q`` and ``relevance``, null where ungraded.  Sums are
    decimal, so taking a row's own grade off again leaves nothing of it.  Without
    other grades of the query it is the mean of all other grades, or null.
    """
    own = pairs.select("id", "q", F.col("relevance").cast("decimal(20,10)").alias("grade"))
    sums = [F.sum("grade").alias("total"), F.count("grade").alias("n")]
    # Written first, so that Spark can split the join at a frequent query.
    queries = materialize(own.groupBy("q").agg(*sums))
    everything = queries.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).first()
    grade, counted = F.coalesce("grade", F.lit(0)), F.col("grade").isNotNull().cast("int")
    others = F.col("n") - counted
    rest = F.lit(everything["n"] or 0) - counted
    mean = lambda total, n: (total - grade).cast("double") / n
    return own.join(queries, "q").select("id", others.alias("graded"), F.when(
        others > 0, mean(F.col("total"), others)).when(
        rest > 0, mean(F.lit(everything["total"] or 0), rest)).alias("query_mean_relevance"))
