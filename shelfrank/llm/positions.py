"""Places of rows in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch


def numbered(rows: DataFrame, order: list[Column], scratch: Scratch, within: str | None = None) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in ``order``, and ``size``, the number counted.

    Positions start anew for each value of the column ``within``, which must not
    be null.  Rows are sorted by range; only the number of rows in each sorted
    partition is added up, so one value may hold any share of all rows.
    """
    tree = F.col(within) if within else F.lit("")
    keyed = rows.withColumn("_group", tree)
    placed = scratch.table(
        keyed.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
        .withColumn("_row", F.monotonically_increasing_id()), "sorted").withColumn("_part", F.shiftright("_row", 33))
    counts = placed.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy("_group")
    before = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = scratch.table(counts.select(
        "_group", "_part", (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(every).alias("size")), "starts")
    return (placed.join(starts, ["_group", "_part"])
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size"))
