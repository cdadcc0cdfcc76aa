"""Where predictions err, and how well they order the products of each query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import materialize


def with_position(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``position``, from 1, of each row in its group; ``order`` must leave no ties.

    Rows are sorted over all tasks, so a group of any size is spread over many:
    each row is counted within its task, after the group's rows in earlier ones.
    """
    placed = materialize(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(placed.groupBy(group, "part").agg(F.count("*").alias("n"))
                         .select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy(group, "part").orderBy(*order)
    return (placed.withColumn("within", F.row_number().over(within)).join(before, [group, "part"])
            .withColumn("position", F.col("before") + F.col("within")).drop("part", "within", "before"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """query, pairs and ndcg for every query with two or more rows.

    ``scored`` has id, query, relevance and prediction.  ``ndcg`` is the sum of
    relevance / log2(position + 1) in the order of predictions, divided by the
    same sum in the best order; rows predicted alike are ordered by id.
    """
    rows = scored.select("id", "query", "relevance", "prediction")

    def gain(order: str) -> DataFrame:
        placed = with_position(rows, "query", [F.desc(order), F.asc("id")])
        return placed.groupBy("query").agg(
            F.count("*").alias("pairs"), F.sum(F.col("relevance") / F.log2(F.col("position") + 1)).alias(order))

    return (gain("prediction").join(gain("relevance").drop("pairs"), "query").where(F.col("pairs") > 1)
            .select("query", "pairs", F.least(F.lit(1.0), F.col("prediction") / F.col("relevance")).alias("ndcg")))


def error_breakdown(scored: DataFrame, segments: list[str]) -> DataFrame:
    """segment_by, segment, pairs, rmse and mean_error for every value of each column of ``segments``."""
    error = F.col("prediction") - F.col("relevance")
    return (scored.select(error.alias("error"), *[F.col(c).cast("double").alias(c) for c in segments])
            .unpivot("error", segments, "segment_by", "segment")
            .groupBy("segment_by", "segment")
            .agg(F.count("*").alias("pairs"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                 F.avg("error").alias("mean_error")))
