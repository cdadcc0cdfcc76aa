"""Declared schemas and readers for the relevance inputs.

Inputs are Parquet tables named after the four raw inputs and the two
experiment tables.  Every reader declares its schema, so a column of the
wrong type fails at read time, and a missing table fails before any job runs,
naming every absent input at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAIR_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("search_term", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "train_pairs": T.StructType(PAIR_FIELDS + [T.StructField("relevance", T.DoubleType())]),
    "test_pairs": T.StructType(PAIR_FIELDS),
    "product_descriptions": T.StructType([
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_description", T.StringType()),
    ]),
    "product_attributes": T.StructType([
        T.StructField("product_uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "search_history": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("num_features", T.IntegerType()),
        T.StructField("stemming", T.BooleanType()),
        T.StructField("rmse_split", T.DoubleType()),
        T.StructField("rmse_cv", T.DoubleType()),
        T.StructField("rmse_std", T.DoubleType()),
        T.StructField("train_time_s", T.DoubleType()),
        T.StructField("search_mode", T.StringType()),
        T.StructField("random_seed", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "run_files": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "raw_exports": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


class MissingInputError(FileNotFoundError):
    """Raised when one or more input tables are absent."""


class InputTypeError(TypeError):
    """Raised when an input column does not have its declared type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jpath, fs = _hadoop_path(spark, path)
    return fs.exists(jpath)


def stored_bytes(spark: SparkSession, data_dir: str, names) -> int:
    """Size of the files of several inputs together."""
    found = [_hadoop_path(spark, table_path(data_dir, name)) for name in names]
    return sum(fs.getContentSummary(jpath).getLength() for jpath, fs in found)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) from which a stream reads table ``name``.

    A table stored as a folder of part files streams from that folder; a
    table stored as one file streams from the input folder, picking up that
    file and any later ``<name>-<n>.parquet`` files that arrive beside it.
    """
    path = table_path(data_dir, name)
    is_dir = _is_dir(spark, path)
    return (path, "*.parquet") if is_dir else (data_dir, f"{name}*.parquet")


def check_inputs(spark: SparkSession, data_dir: str, names) -> None:
    """Fail, naming every absent input, if any of ``names`` is missing."""
    missing = [n for n in names if not path_exists(spark, table_path(data_dir, n))]
    if missing:
        raise MissingInputError(
            f"missing input tables under {data_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema, checking the stored types."""
    check_inputs(spark, data_dir, [name])
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [f"{f.name} ({stored.get(f.name)} instead of {f.dataType.simpleString()})"
             for f in declared.fields
             if f.name in stored and not _compatible(stored[f.name], f.dataType)]
    absent = [f.name for f in declared.fields if f.name not in stored]
    if wrong or absent:
        raise InputTypeError(
            f"input {name}: wrong column types {wrong}, missing columns {absent}")
    return spark.read.schema(declared).parquet(path)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Timestamps may be stored with or without a time zone.
    return isinstance(stored, (T.TimestampType, T.TimestampNTZType)) and \
        isinstance(declared, T.TimestampType)


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several inputs, failing first with the full list of absent ones."""
    names = list(names)
    check_inputs(spark, data_dir, names)
    return {n: read_table(spark, data_dir, n) for n in names}
