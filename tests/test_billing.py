"""Publishing, loads that break off, denials and export checks on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.operators.billing import denial_followup
from carebook.operators.export_check import check_export, unconvertible_rows
from carebook.plans import billing, timecards
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.publish import publish, published
from carebook.sources.tables import SCHEMAS, read_table


def test_a_run_that_breaks_off_changes_nothing_and_can_be_repeated(spark, sf0001, monkeypatch):
    root = fresh_path(spark, "publish-test")

    def broken(path):
        spark.range(3).write.parquet(f"{path}/one")
        raise RuntimeError("stopped")

    publish(spark, root, "monday", lambda path: spark.range(1).write.parquet(f"{path}/one"))
    before = published(spark, root)
    with pytest.raises(RuntimeError):
        publish(spark, root, "tuesday", broken)
    assert published(spark, root) == before and published(spark, root, "tuesday") is None

    with monkeypatch.context() as patch:
        patch.setattr(billing.billing, "receivables", lambda *_: broken(fresh_path(spark, "unused")))
        with pytest.raises(RuntimeError):
            billing.billing_medallion(spark, sf0001, root, "tuesday")
    gold = sorted(map(str, billing.billing_medallion(spark, sf0001, root, "tuesday").collect()))
    assert published(spark, root) == published(spark, root, "tuesday") != before
    monkeypatch.setattr(billing, "build_billing_layers", broken)  # a published run is not built again
    assert sorted(map(str, billing.billing_medallion(spark, sf0001, root, "tuesday").collect())) == gold


def test_every_row_lands_in_one_layer(spark, odd_dir):
    root = fresh_path(spark, "layers-test")
    billing.billing_medallion(spark, odd_dir, root)
    folder = published(spark, root)
    for name in ("claims", "claim_events", "remit_messages"):
        assert spark.read.parquet(f"{folder}/bronze/{name}").exceptAll(read_table(spark, odd_dir, name)).isEmpty()
    messages = spark.read.parquet(f"{folder}/silver/remittances")
    assert messages.count() == read_table(spark, odd_dir, "remit_messages").count()
    assert not messages.where("is_valid = (size(reasons) > 0)").count()
    claims = spark.read.parquet(f"{folder}/silver/claims")
    assert {r.reason for r in claims.select(F.explode("reasons").alias("reason")).distinct().collect()} <= {
        "not_exported", "no_date_of_service", "no_charge"}


def test_a_load_that_lost_its_mark_loads_nothing_twice(spark, sf0001):
    source, root = read_table(spark, sf0001, "timecards"), fresh_path(spark, "load-test")
    early = source.where("loaded_at < timestamp_ntz'2024-09-01'")
    timecards.incremental_load(spark, early, f"{root}/target", f"{root}/lost")  # stopped before the mark was stored
    rows, mark = timecards.incremental_load(spark, source, f"{root}/target", f"{root}/marks")
    again, same = timecards.incremental_load(spark, source, f"{root}/target", f"{root}/marks")
    expected = source.where("loaded_at > timestamp_ntz'2024-06-30'")
    loaded = spark.read.parquet(f"{root}/target").drop("_batch")
    assert rows.count() == expected.count() == loaded.count() and loaded.exceptAll(expected).isEmpty()
    assert again.isEmpty() and same == mark


def message(i, day, claim, lines, hour=0):
    body = {"claim_id": claim, "lines": [{"paid": paid, "adjustments": [{"code": c} for c in codes]} for paid, codes in lines]}
    return (i, dt.datetime(2024, 5, day, hour), "api", "P", json.dumps(body))


def test_payments_count_after_the_first_denial_only(spark):
    arrived = [
        message(5, 9, 1, [(40, ["CO-45"]), (0, ["PR-1"]), (7, ["CO-16"])]), message(1, 3, 1, [(0, ["CO-97", "CO-16", "CO-45"])], 12),
        message(2, 2, 1, [(100, [])]), message(3, 3, 1, [(50, [])], 12), message(4, 6, 1, [(25, ["16", "X-Y-16", None])], 11),
        message(6, 4, 2, [(0, ["CO-204"])]), message(7, 4, 3, [(0, ["CO-197"])]), message(8, 4, 4, [(0, ["CO-45"])]),
    ]
    arrived.append((1, dt.datetime(2024, 5, 8), *arrived[1][2:]))  # delivered again
    typed = spark.createDataFrame([(1, None, 5.0, None), (2, None, -1.0, 4.0), (3, dt.date(2024, 6, 1), 9.0, 9.0), (4, None, 1.0, 1.0)],
                                  "claim_id long, date_paid_in_full date, due_from_patient double, due_from_insurance double")
    got = {r.claim_id: tuple(r)[1:] for r in denial_followup(typed, spark.createDataFrame(arrived, SCHEMAS["remit_messages"])).collect()}
    assert got == {
        1: (2, ["CO-16", "CO-97"], dt.datetime(2024, 5, 3, 12), 65.0, 2, 5.0, "recovered"),
        2: (1, ["CO-204"], dt.datetime(2024, 5, 4), 0.0, None, 3.0, "open"),
        3: (1, ["CO-197"], dt.datetime(2024, 5, 4), 0.0, None, 0.0, "closed")}


def test_export_columns_against_expected_ones(spark):
    export = spark.createDataFrame(
        [("1", " 2024-01-05", "3", 1.5, None), ("x", "2024-01-05", "4.5", None, None), (None, "", "$5", 2.0, "a")],
        T.StructType([T.StructField(n, t) for n, t in ((" id", T.StringType()), ("day ", T.StringType()), ("amount", T.StringType()),
                                                       ("rate", T.DoubleType()), ("Note.1", T.StringType()))]))
    expected = T.StructType.fromDDL("id bigint, day date, amount double, rate double, gone int")
    assert sorted(map(tuple, check_export(export, expected).collect())) == [
        ("Note.1", None, "string", "extra", 1, None), ("amount", "double", "string", "mistyped", 3, 1),
        ("day", "date", "string", "mistyped", 3, 2), ("gone", "int", None, "missing", None, None),
        ("id", "bigint", "string", "mistyped", 2, 1), ("rate", "double", "double", "ok", 2, 0)]
    assert sorted(r.unconvertible for r in unconvertible_rows(export, expected).collect()) == [["day"], ["day", "amount"], ["id"]]


def test_export_check_agrees_with_the_typed_claims(spark, sf001):
    typed = claims_typed(read_table(spark, sf001, "claims"))
    kept = typed.select([F.count(c).alias(c) for c in typed.columns]).first()
    for row in billing.claims_export_schema_check(spark, sf001).collect():
        assert row.status in ("ok", "mistyped") and row.filled - row.unconvertible == kept[row.column_name]
