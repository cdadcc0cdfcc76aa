"""Session helpers: durable materialization and output locations.

Intermediate tables that many fits read (the feature matrix above all) are cut
from their lineage by writing them as Parquet tables in the folder the cluster
names in ``spark.checkpoint.dir``, so a lost executor costs a re-read, not a
rebuild of every upstream join and text job.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder the result is written there as a Parquet table
    and read back: one pass over the plan, a lost executor costs a re-read,
    and later readers get column pruning and the table's real size (which the
    planner uses to choose between broadcast and shuffle joins).  Without one
    it is persisted to memory and disk, which Spark can recompute from lineage
    if blocks are lost.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for job outputs."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "no output folder given and spark.checkpoint.dir is not set")
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
