"""Streaming merge of appended feature-search results.

The merge is a stateful streaming aggregation: per merge key the state keeps
one row, the newest by (written_at desc, rmse_cv, run_id), via ``min_by``.  A
late row with an older ``written_at`` loses to the stored one, exactly as in
the batch merge.  State size is the number of merge keys, not of rows.

The result is upserted as a snapshot per micro-batch (complete output mode),
written with overwrite to ``snapshots/batch=<id>`` and then recorded in a
commit log; readers take the newest committed snapshot.  A replayed batch
rewrites its own snapshot, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.results import HISTORY_COLUMNS, MERGE_KEY, newest_first
from shelfrank.sources.tables import SCHEMAS


def history_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["search_history"])
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def merged_stream(history: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in HISTORY_COLUMNS])
    rank = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(newest_first())])
    return history.groupBy(*MERGE_KEY).agg(F.min_by(row, rank).alias("_row")) \
        .select("_row.*")


def upsert_snapshots(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch={batch_id}")
        spark.createDataFrame([(int(batch_id),)], "batch_id long") \
            .write.mode("append").parquet(f"{out_dir}/commits")

    query = (stream.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    last = spark.read.parquet(f"{out_dir}/commits").agg(F.max("batch_id")).first()[0]
    return spark.read.schema(SCHEMAS["search_history"]) \
        .parquet(f"{out_dir}/snapshots/batch={last}")
