"""Input readers: absent inputs and wrong column types fail early."""

import pytest

from shelfrank.plans.feature_jobs import load_pairs
from shelfrank.sources.tables import InputTypeError, MissingInputError, read_table


def test_absent_inputs_are_all_named(spark, tmp_path):
    with pytest.raises(MissingInputError) as err:
        load_pairs(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    for name in ("train_pairs", "test_pairs", "product_descriptions"):
        assert name in str(err.value)


def test_wrong_column_type_fails(spark, tmp_path):
    spark.createDataFrame([("x", 1)], "product_uid string, product_description long") \
        .write.parquet(str(tmp_path / "product_descriptions.parquet"))
    with pytest.raises(InputTypeError):
        read_table(spark, str(tmp_path), "product_descriptions")
