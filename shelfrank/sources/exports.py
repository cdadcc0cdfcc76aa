"""Delimited-text exports of the four raw inputs, kept as whole files in a table.

Each row of ``raw_exports`` is one file, so files are parsed side by side, one
in a task at a time; records may span lines, which rules out cutting a file.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import scratch_path
from shelfrank.sources.csv_files import MISSING_MARKERS
from shelfrank.sources.tables import SCHEMAS, MissingInputError

#: Table and text encoding of each dataset.
DATASETS = {
    "train": ("train_pairs", "iso-8859-1"),
    "test": ("test_pairs", "iso-8859-1"),
    "attributes": ("product_attributes", "iso-8859-1"),
    "product_descriptions": ("product_descriptions", "utf-8"),
}
RECORD_COLUMNS = ["id", "product_uid", "product_title", "search_term", "relevance", "name", "value",
                  "product_description"]
BATCH_RECORDS = 10_000


def parsed(content: bytes, encoding: str, names: list[str]) -> Iterator[list[list[str | None]]]:
    """Batches of a file's records as columns in the order of ``names``.

    The header line says which field stands where.  Quotes inside a quoted field
    are doubled, and backslashes mean nothing.  A field that the header lacks is
    null; a record with more fields than the header raises ValueError.
    """
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding, newline=""))
    header = next(rows, [])
    while batch := list(islice(filter(None, rows), BATCH_RECORDS)):
        if any(len(row) > len(header) for row in batch):
            raise ValueError(f"a record has more fields than {header}")
        places = [header.index(name) if name in header else len(header) for name in names]
        yield [[None if place >= len(row) or row[place] in MISSING_MARKERS else row[place] for row in batch]
               for place in places]


def read_dataset(exports: DataFrame, dataset: str) -> DataFrame:
    """All records of a dataset's files with the types of its table; a malformed number is an error."""
    table, encoding = DATASETS[dataset]
    types = SCHEMAS[table]
    names = types.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for columns in parsed(content.as_py(), encoding, names):
                    yield pa.record_batch([pa.array(c, pa.string()) for c in columns], names)

    files = exports.where(F.col("dataset") == dataset).repartition("file_id").select("content")
    text = files.mapInArrow(parse, ", ".join(f"{n} string" for n in names))
    return text.select(*[F.col(f.name).cast(f.dataType) for f in types.fields])


def ingest_exports(exports: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write one typed table per dataset under ``out_dir`` and return all their records.

    Fails before writing anything if a dataset has no file, and names every such one.
    """
    present = {r["dataset"] for r in exports.select("dataset").distinct().collect()}
    missing = [d for d in DATASETS if d not in present]
    if missing:
        raise MissingInputError(f"no exported file of: {', '.join(missing)}")
    spark = exports.sparkSession
    out, records = out_dir or scratch_path(spark, "exports"), None
    for dataset in DATASETS:
        read_dataset(exports, dataset).write.parquet(f"{out}/{dataset}")
        own = spark.read.parquet(f"{out}/{dataset}").withColumn("dataset", F.lit(dataset))
        records = own if records is None else records.unionByName(own, allowMissingColumns=True)
    return records.select("dataset", *RECORD_COLUMNS)
