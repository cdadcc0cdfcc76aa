"""Reproducible holdout and cross-validation assignment.

A pair's part and fold depend only on (purpose, seed, id): the first eight hex
digits of ``md5('<purpose><seed>:<id>')`` read as an unsigned 32-bit number.
No shuffle, no ordering and no dependence on partitioning (unlike
``randomSplit``), and any SQL engine with md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = float(1 << 32)


def id_hash(salt: str, id_col: Column) -> Column:
    """First 32 bits of md5(salt + ':' + id) as a non-negative BIGINT."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def holdout_flag(id_col: Column, seed: int = 42, share: float = 0.2) -> Column:
    """True for the holdout part, about ``share`` of all ids."""
    return id_hash(f"holdout{seed}", id_col) < F.lit(int(share * _SPAN))


def fold_of(id_col: Column, seed: int = 42, k: int = 5) -> Column:
    """Fold number 0..k-1."""
    return (id_hash(f"fold{seed}", id_col) % k).cast("int")


def holdout_split(train: DataFrame, seed: int = 42, share: float = 0.2) -> DataFrame:
    """id, part ('fit' or 'holdout') for every graded pair."""
    return train.select("id", F.when(holdout_flag(F.col("id"), seed, share), "holdout")
                        .otherwise("fit").alias("part"))


def cv_folds(train: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """id, fold for every graded pair."""
    return train.select("id", fold_of(F.col("id"), seed, k).alias("fold"))


HOLDOUT_SPLIT_SQL = """
SELECT id,
       CASE WHEN ('0x' || substr(md5('holdout42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT
                 < 858993459 THEN 'holdout' ELSE 'fit' END AS part
FROM train_pairs
"""

CV_FOLDS_SQL = """
SELECT id,
       CAST((('0x' || substr(md5('fold42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT) % 5 AS INTEGER)
           AS fold
FROM train_pairs
"""
