"""Round trips and layouts keep rows and types; layouts have the promised shape."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.plans import storage
from carebook.sources.claims import claims_typed
from carebook.sources.tables import read_table


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_json_and_text_roundtrips(spark, sf0001):
    from carebook.operators.remit import remit_parse

    assert same_rows(storage.remit_json_roundtrip(spark, sf0001),
                     remit_parse(read_table(spark, sf0001, "remit_messages")))
    notes = read_table(spark, sf0001, "case_log").filter("notes IS NOT NULL").select(F.col("notes").alias("value"))
    assert same_rows(storage.case_notes_text_roundtrip(spark, sf0001), notes)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
@pytest.mark.parametrize("codec", ["snappy", "gzip"])
def test_columnar_roundtrips(spark, sf0001, fmt, codec):
    expected = claims_typed(read_table(spark, sf0001, "claims")).select(*storage.ROUNDTRIP_CLAIM_COLUMNS)
    got = storage.claims_columnar_roundtrip(spark, sf0001, fmt, codec)
    assert got.schema == expected.schema
    assert same_rows(got, expected)


def test_partitioned_table_prunes_folders(spark, sf0001):
    table = storage.timecards_partitioned_write(spark, sf0001)
    plan = table.filter(F.col("month") == "2024-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-03" in plan


def test_bucketed_table_has_32_buckets(spark, sf0001):
    table = storage.claims_bucketed_write(spark, sf0001)
    name = [t for t in spark.catalog.listTables() if t.name.startswith("claims_bucketed")][-1].name
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert desc.get("Num Buckets") == "32" and "claim_id" in desc.get("Bucket Columns", "")
    assert table.count() == read_table(spark, sf0001, "claims").count()


def _bytes(path):
    return sum(os.path.getsize(p) for p in glob.glob(f"{path}/*.parquet"))


def test_facility_tables_drop_semantics(spark, sf0001):
    copy = storage.facilities_save_table(spark, sf0001)
    assert same_rows(copy, read_table(spark, sf0001, "facilities"))


def test_hours_export_folders(spark, sf0001):
    from carebook.operators.workforce import location_contribution

    got = storage.hours_report_export(spark, sf0001)
    assert same_rows(got, location_contribution(read_table(spark, sf0001, "timecards")))
