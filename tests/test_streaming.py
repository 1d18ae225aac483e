"""Streaming jobs driven by small multi-file sources: batch parity, late rows,
redeliveries, out-of-order changes and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carebook.operators import cdc
from carebook.operators.remit import remit_parse
from carebook.sources.tables import SCHEMAS, read_table
from carebook.streaming import core, jobs

T0 = dt.datetime(2024, 3, 1, 8, 0)


def stage(spark, rows_per_file, schema, folder):
    """Write each list of rows as its own file, in order (one file per micro-batch)."""
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return folder


def event(eid, claim, seq, op, changed, received, status="BILLED", paid=1.0):
    return (eid, claim, seq, op, changed, received, status, paid, 0.0, 0.0, None, None)


def stream_of(spark, folder, name="claim_events", max_files=1):
    return core.stream_source(spark, folder, SCHEMAS[name], max_files=max_files).select(*SCHEMAS[name].fieldNames())


def nested_source(spark, folder, name="claim_events", max_files=1):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_window_counts_equal_batch_and_survive_restart(spark, sf0001):
    events = read_table(spark, sf0001, "claim_events")
    tmp = tempfile.mkdtemp(prefix="stream-")
    src = f"{tmp}/src"
    events.repartition(6).write.parquet(src)
    root = f"{tmp}/run"
    core.stream_window_counts(nested_source(spark, src, max_files=2), f"{root}/out", f"{root}/ckpt",
                              trigger={"availableNow": True})
    # a second start from the same checkpoint finds nothing new and keeps the result
    core.stream_window_counts(nested_source(spark, src, max_files=2), f"{root}/out", f"{root}/ckpt")
    got = core.read_latest_batch(spark, f"{root}/out", core.WINDOW_COUNT_SCHEMA)
    expected = core.window_counts(events)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dedupe_keeps_earliest_copy_across_batches(spark):
    tmp = tempfile.mkdtemp(prefix="dedupe-")
    a = event(1, 10, 1, "I", T0, T0 + dt.timedelta(hours=1))
    a_again = event(1, 10, 1, "I", T0, T0 + dt.timedelta(days=2))
    b = event(2, 10, 2, "U", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, hours=2))
    b_same_batch = event(2, 10, 2, "U", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, hours=1))
    src = stage(spark, [[a], [b, b_same_batch, a_again], [a_again]], SCHEMAS["claim_events"], f"{tmp}/src")
    out = jobs.event_stream_dedupe(spark, nested_source(spark, src), f"{tmp}/run")
    rows = {r.event_id: r.received_at for r in out.collect()}
    assert rows == {1: T0 + dt.timedelta(hours=1), 2: T0 + dt.timedelta(days=1, hours=1)}


def test_late_drop_counts_lie_between_on_time_and_all_rows(spark):
    tmp = tempfile.mkdtemp(prefix="late-")
    day = dt.timedelta(days=1)
    files = [
        [event(1, 1, 1, "I", T0, T0)],
        [event(2, 1, 2, "U", T0 + 3 * day, T0 + 3 * day)],
        [event(3, 2, 1, "I", T0, T0 + 3 * day + dt.timedelta(hours=1))],      # too late: window may be closed
        [event(4, 2, 2, "U", T0 + 2.5 * day, T0 + 3 * day + dt.timedelta(hours=2))],  # within the allowance
    ]
    src = stage(spark, files, SCHEMAS["claim_events"], f"{tmp}/src")
    got = {r.window_start.date(): r.events for r in jobs.event_late_drop(spark, nested_source(spark, src), f"{tmp}/run").collect()}
    assert got[T0.date()] in (1, 2)
    assert got[(T0 + 3 * day).date()] == 1
    assert got[(T0 + 2.5 * day).date()] == 1


def test_stream_upsert_order_and_replay(spark):
    tmp = tempfile.mkdtemp(prefix="upsert-")
    base = spark.createDataFrame([(10, None, 5.0, 0.0, 0.0, None, None), (11, None, 7.0, 0.0, 0.0, None, None)],
                                 "claim_id long, status string, total_payments_amount double, due_from_patient double, "
                                 "due_from_insurance double, last_payment_date date, date_paid_in_full date")
    later = event(3, 10, 3, "U", T0, T0, "PAID", 9.0)
    earlier = event(2, 10, 2, "U", T0, T0 + dt.timedelta(hours=1), "PARTIAL", 4.0)   # arrives after a later seq
    delete = event(5, 11, 4, "D", T0, T0, None, None)
    resurrect = event(4, 11, 3, "U", T0, T0 + dt.timedelta(hours=2), "BILLED", 1.0)  # older than the delete
    insert = event(6, 12, 1, "I", T0, T0, "BILLED", 2.0)
    src = stage(spark, [[later, delete], [earlier], [resurrect, insert]], SCHEMAS["claim_events"], f"{tmp}/src")

    def state():
        current = cdc.cdc_apply(base, core.latest_changes(spark, f"{tmp}/ckpt"))
        return {r.claim_id: (r.status, r.total_payments_amount, r.last_seq) for r in current.collect()}

    core.stream_latest_changes(nested_source(spark, src), f"{tmp}/ckpt")
    result = state()
    assert result == {10: ("PAID", 9.0, 3), 12: ("BILLED", 2.0, 1)}
    # a restart goes on with new files only, and an event that comes again changes nothing
    stage(spark, [[], [], [], [earlier, event(7, 12, 2, "U", T0, T0, "PAID", 8.0)]], SCHEMAS["claim_events"], src)
    core.stream_latest_changes(nested_source(spark, src), f"{tmp}/ckpt")
    assert state() == result | {12: ("PAID", 8.0, 2)}
    # the whole feed applied in one batch gives the batch result
    feed = spark.createDataFrame([later, delete, earlier, resurrect, insert], SCHEMAS["claim_events"])
    batch_result = {r.claim_id: (r.status, r.total_payments_amount, r.last_seq) for r in cdc.cdc_apply(base, feed).collect()}
    assert batch_result == result


def test_stream_upsert_equals_batch_apply(spark, sf0001):
    out = jobs.claim_stream_upsert(spark, sf0001)
    from carebook.plans.changes import _base, _events

    expected = cdc.cdc_apply(_base(spark, sf0001), _events(spark, sf0001))
    cols = ["claim_id", *cdc.TRACKED, "last_seq"]
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_remit_ingest_restart_is_exact(spark, sf0001):
    msgs = read_table(spark, sf0001, "remit_messages")
    tmp = tempfile.mkdtemp(prefix="remit-")
    src = f"{tmp}/src"
    msgs.repartition(4).write.parquet(src)
    jobs.remit_landing_ingest(spark, src, f"{tmp}/run", max_files=1)
    got = jobs.remit_landing_ingest(spark, src, f"{tmp}/run", max_files=1)
    archived = [f for _, _, names in os.walk(f"{tmp}/run/archive") for f in names if f.endswith(".parquet")]
    assert len(archived) >= 3 and not set(archived) & set(os.listdir(src))
    assert got.count() == msgs.count() == got.select("msg_id").distinct().count()


def test_dead_letter_equals_batch_validation(spark, sf0001):
    from carebook.operators.remit import dead_letter_reasons, remit_schema_validation

    out = jobs.remit_stream_dead_letter(spark, sf0001)
    v = remit_schema_validation(read_table(spark, sf0001, "remit_messages"))
    expected = v.withColumn("reasons", dead_letter_reasons(v)).filter(F.size("reasons") > 0)
    assert sorted((r.msg_id, tuple(r.reasons)) for r in out.collect()) == sorted(
        (r.msg_id, tuple(r.reasons)) for r in expected.collect())


def test_live_balances_equal_batch_totals(spark, sf0001):
    from carebook.plans.changes import _base, _events

    def rows(df):
        return sorted(((r.status, r.claims, round(r.due_patient, 6), round(r.due_insurance, 6)) for r in df.collect()),
                      key=repr)

    expected = core.balance_by_status(cdc.latest_per_claim(_events(spark, sf0001)).where("op <> 'D'"))
    assert rows(jobs.open_balance_live(spark, sf0001)) == rows(expected)


def test_balances_follow_deletes_and_are_refreshed_while_running(spark):
    tmp = tempfile.mkdtemp(prefix="live-")
    batches = [[event(1, 20, 1, "I", T0, T0, "BILLED", 2.0), event(2, 21, 1, "I", T0, T0, "paid ", 3.0)],
               [event(3, 20, 2, "D", T0, T0, None, None)], [event(4, 21, 2, "D", T0, T0, None, None)]]
    seen = []
    for k in range(3):
        src = stage(spark, [batches[k]], SCHEMAS["claim_events"], f"{tmp}/src/{k}")
        live = jobs.live_balances(spark, nested_source(spark, f"{tmp}/src"), f"{tmp}/run", every=0.5)
        seen.append(sorted((r.status, r.claims) for r in live.collect()))
        assert os.path.isdir(src)
    assert seen == [[("BILLED", 1), ("PAID", 1)], [("PAID", 1)], []]


def test_postings_match_over_batches_and_a_restart(spark, sf001):
    """Both feeds arrive in four files; the job stops after two of them and goes on from its checkpoint."""
    tmp = tempfile.mkdtemp(prefix="postings-")
    names = ("claim_events", "remit_messages")
    cuts = ["0001-01-01", "2023-07-01", "2024-03-01", "2024-08-01", "9999-01-01"]

    def deliver(k):
        for name in names:
            read_table(spark, sf001, name).where(F.col("received_at").between(
                F.lit(cuts[k]).cast("timestamp_ntz"), F.lit(cuts[k + 1]).cast("timestamp_ntz") - F.expr("interval 1 microsecond"))
            ).coalesce(1).write.parquet(f"{tmp}/{name}/part{k}")

    def run():
        events, messages = (nested_source(spark, f"{tmp}/{name}", name) for name in names)
        return [tuple(r) for r in jobs.postings(spark, events, messages, f"{tmp}/run").collect()]

    deliver(0), deliver(1)
    early = run()
    deliver(2), deliver(3)
    got = run()

    events = cdc.distinct_events(read_table(spark, sf001, "claim_events")).where("upper(trim(status)) = 'PAID'").collect()
    messages = remit_parse(read_table(spark, sf001, "remit_messages")).where("parsed").collect()
    pairs = [(e, m) for e in events for m in messages
             if e.claim_id == m.claim_id and abs(e.received_at - m.received_at) <= dt.timedelta(days=30)]
    expected = [(e.claim_id, e.event_id, m.msg_id, "matched", e.total_payments_amount, m.paid_total) for e, m in pairs]
    paid, remitted = {e.event_id for e, _ in pairs}, {m.msg_id for _, m in pairs}
    expected += [(e.claim_id, e.event_id, None, "no_remittance", e.total_payments_amount, None) for e in events if e.event_id not in paid]
    expected += [(m.claim_id, None, m.msg_id, "no_payment", None, m.paid_total) for m in messages if m.msg_id not in remitted]
    assert pairs and sorted(got, key=str) == sorted(expected, key=str)
    assert 0 < len(early) < len(got)
    # state is bounded: a row older than the last month and its allowance has left it
    waiting = spark.read.format("statestore").option("joinSide", "left").load(f"{tmp}/run/checkpoint").select("value.payment_at")
    assert waiting.count() < len(events) / 4


@pytest.fixture(scope="module")
def table_folders(spark):
    """Tables that are folders of two files each; the remittances are made up for the test."""
    tmp = tempfile.mkdtemp(prefix="folders-")
    day = dt.timedelta(days=1)
    tables = {
        "claim_events": [[event(1, 10, 1, "I", T0, T0), event(1, 10, 1, "I", T0, T0 + 2 * day)],
                         [event(2, 10, 2, "U", T0 + day, T0 + day, "PAID", 5.0)]],
        "remit_messages": [[(1, T0 + 2 * day, "api", "P", '{"claim_id":10,"check_no":"C","payer":"P","paid_date":"2024-03-02","lines":[]}')],
                           [(2, T0 + 2 * day, "api", "P", "<html>")]],
        "claims": [[]],
    }
    for name, files in tables.items():
        for rows in files:
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp}/{name}.parquet")
    return tmp


@pytest.mark.parametrize("job, columns, expected", [
    (jobs.claim_event_late_drop, ["window_start", "events"], [(dt.datetime(2024, 3, 1), 2), (dt.datetime(2024, 3, 2), 1)]),
    (jobs.remit_stream_dead_letter, ["msg_id"], [(2,)]),
    (jobs.claim_event_window_counts, ["window_start", "op", "events"], [(dt.datetime(2024, 3, 1), "I", 2), (dt.datetime(2024, 3, 2), "U", 1)]),
    (jobs.claim_event_stream_dedupe, ["event_id", "received_at"], [(1, T0), (2, T0 + dt.timedelta(days=1))]),
    (jobs.claim_stream_upsert, ["claim_id", "status", "last_seq"], [(10, "PAID", 2)]),
    (jobs.remit_posting_stream, ["event_id", "msg_id", "outcome"], [(2, 1, "matched")]),
    (jobs.open_balance_live, ["status", "claims"], [("PAID", 1)]),
])
def test_tables_that_are_folders_are_streamed_whole(spark, table_folders, job, columns, expected):
    assert sorted(tuple(r) for r in job(spark, table_folders).select(*columns).collect()) == expected
