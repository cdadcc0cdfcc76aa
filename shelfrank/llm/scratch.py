"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import checkpoint_dir


class Scratch:
    """Tables written once, read by later steps, and deleted when they are done with.

    Writing a table cuts its lineage: losing an executor costs a re-read.  The
    tables lie under ``spark.checkpoint.dir``, which every executor shares.
    Those that a returned DataFrame still reads are kept.
    """

    def __init__(self, spark: SparkSession):
        root = checkpoint_dir(spark)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        self.spark = spark
        self.root = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self.made: list[str] = []

    def path(self, name: str) -> str:
        """A new folder of this run."""
        self.made.append(f"{self.root}/{len(self.made)}-{name}")
        return self.made[-1]

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the tables of that name which this object wrote."""
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p in self.made if p.endswith(f"-{name}")]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self.made.remove(path)
