"""Exported files: made-up records with every kind of quoting, against the fields they were made from."""

import pytest
from pyspark.errors import PythonException

from shelfrank.sources.exports import ingest_exports
from shelfrank.sources.tables import SCHEMAS, MissingInputError

FILES = [
    ("train", 'id,product_uid,product_title,search_term,relevance\r\n'
              '1,10,"12"" pipe, steel","a\r\nb",2.33\r\n2,10,5" pipe\\,None ,3\r\n', "iso-8859-1"),
    ("train", '"search_term","id","product_uid","product_title","relevance"\n"½ in","3","11","café °","N/A"\n', "iso-8859-1"),
    ("test", "id,product_uid,product_title,search_term\n4,12,nan,lamp", "iso-8859-1"),
    ("attributes", 'product_uid,name,value\n,,\n10,Bullet01,"<NA>"\n10,Bullet01,"<NA>"\n', "iso-8859-1"),
    ("product_descriptions", 'product_uid,product_description\n10,"über\n\n""x"" \\"\n11,""\n', "utf-8"),
]
WANTED = [
    ("train", 1, 10, '12" pipe, steel', "a\r\nb", 2.33, None, None, None),
    ("train", 2, 10, '5" pipe\\', "None ", 3.0, None, None, None),
    ("train", 3, 11, "café °", "½ in", None, None, None, None),
    ("test", 4, 12, None, "lamp", None, None, None, None),
    ("attributes", None, None, None, None, None, None, None, None),
    ("attributes", None, 10, None, None, None, "Bullet01", None, None),
    ("attributes", None, 10, None, None, None, "Bullet01", None, None),
    ("product_descriptions", None, 10, None, None, None, None, None, 'über\n\n"x" \\'),
    ("product_descriptions", None, 11, None, None, None, None, None, None),
]


def exports(spark, files):
    return spark.createDataFrame([(i, dataset, f"{i}.csv", bytearray(text.encode(encoding)))
                                  for i, (dataset, text, encoding) in enumerate(files)], SCHEMAS["raw_exports"])


def test_records_come_back_typed(spark, out_dir):
    rows = ingest_exports(exports(spark, FILES), f"{out_dir}/a").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(WANTED, key=repr)
    assert spark.read.parquet(f"{out_dir}/a/train").schema.simpleString() == SCHEMAS["train_pairs"].simpleString()


def test_absent_datasets_and_bad_records_fail(spark, out_dir):
    with pytest.raises(MissingInputError, match="test, attributes, product_descriptions"):
        ingest_exports(exports(spark, FILES[:2]), f"{out_dir}/b")
    long = [*FILES, ("test", "id,product_uid,product_title,search_term\n5,1,a,b,c\n", "iso-8859-1")]
    with pytest.raises(PythonException, match="more fields"):
        ingest_exports(exports(spark, long), f"{out_dir}/c")
