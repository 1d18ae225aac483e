"""A table that cannot be read is an error, never an empty one."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from carebook.plans.timecards import incremental_load
from carebook.session import fresh_path
from carebook.streaming.core import read_batches


def _broken(spark, name):
    """A folder with a file that is no Parquet, made for the test."""
    path = fresh_path(spark, name)
    spark.createDataFrame([("not parquet",)], "value string").write.text(path)
    return path


def test_unreadable_mark_loads_nothing(spark):
    source = spark.createDataFrame([(1, dt.datetime(2024, 7, 2))], "entry_id long, loaded_at timestamp_ntz")
    target = fresh_path(spark, "load-target")
    with pytest.raises(Exception):
        incremental_load(spark, source, target, _broken(spark, "marks"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(target)
    rows, mark = incremental_load(spark, source, target, fresh_path(spark, "marks"))
    assert rows.count() == 1 and mark == dt.datetime(2024, 7, 2)


def test_batches_that_were_never_written_are_empty_and_broken_ones_fail(spark):
    schema = T.StructType([T.StructField("x", T.LongType())])
    assert read_batches(spark, fresh_path(spark, "batches"), schema).count() == 0
    with pytest.raises(Exception):
        read_batches(spark, _broken(spark, "batches"), schema).count()
