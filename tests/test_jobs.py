"""Job-level laws and brute-force checks for jobs without reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from carebook.operators import facilities as fac
from carebook.operators import timecards as tc
from carebook.plans import claims, timecards, workforce
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.tables import SCHEMAS, read_table


def test_hierarchy_matches_python_walk(spark, sf001):
    rows = read_table(spark, sf001, "facilities").collect()
    parent = {r.location_id: r.parent_location_id for r in rows}
    got = {r.location_id: (r.depth, r.root_id, list(r.path), r.broken)
           for r in fac.facility_hierarchy(read_table(spark, sf001, "facilities")).collect()}
    for loc in parent:
        path, broken, cur = [loc], False, parent[loc]
        while cur is not None:
            if cur not in parent or cur in path:
                broken = True
                break
            path.insert(0, cur)
            cur = parent[cur]
        assert got[loc] == (len(path) - 1, path[0], path, broken), loc


def test_hierarchy_cycle_and_orphan(spark):
    rows = [("A", "n", "B", "unit"), ("B", "n", "A", "campus"), ("C", "n", "ZZ", "unit"), ("R", "n", None, "region")]
    df = spark.createDataFrame([(a, b, c, d, "S", None, None, True) for a, b, c, d in rows], SCHEMAS["facilities"])
    got = {r.location_id: (r.path, r.broken) for r in fac.facility_hierarchy(df).collect()}
    assert got["A"] == (["B", "A"], True) and got["C"] == (["C"], True) and got["R"] == (["R"], False)


def test_backfill_replaces_only_its_month(spark, sf001):
    t = read_table(spark, sf001, "timecards")
    table = f"bf_{uuid.uuid4().hex[:8]}"
    result = timecards.period_backfill(spark, t, table, fresh_path(spark, "bf"), "2024-03")
    cols = tc.TIMECARD_COLUMNS
    month = F.date_format("pay_period_start", "yyyy-MM")
    early = tc.timecard_current(t.filter(F.col("loaded_at") < F.lit("2024-07-01").cast("timestamp_ntz")))
    want_other = early.filter(~F.coalesce(month == "2024-03", F.lit(False))).select(*cols)
    want_month = tc.timecard_current(t).filter(month == "2024-03").select(*cols)
    got = sorted(map(repr, result.collect()))
    assert got == sorted(map(repr, want_other.unionByName(want_month).collect()))
    again = timecards.period_backfill(spark, t, table, "", "2024-03", create=False)
    assert sorted(map(repr, again.collect())) == got


def test_incremental_loads_compose(spark, sf001):
    t = read_table(spark, sf001, "timecards")
    root = fresh_path(spark, "inc")
    first, mark1 = timecards.incremental_load(spark, t.filter(F.col("loaded_at") <= F.lit("2024-09-01").cast("timestamp_ntz")),
                                              f"{root}/target", f"{root}/marks")
    second, mark2 = timecards.incremental_load(spark, t, f"{root}/target", f"{root}/marks")
    one = fresh_path(spark, "inc1")
    whole, _ = timecards.incremental_load(spark, t, f"{one}/target", f"{one}/marks")
    assert mark1 <= mark2
    assert sorted(map(repr, first.unionByName(second).collect())) == sorted(map(repr, whole.collect()))


def test_json_export_parses_back(spark, sf001):
    typed = claims_typed(read_table(spark, sf001, "claims"))
    docs = {r.claim_id: json.loads(r.doc) for r in claims.claim_json_export(spark, sf001).collect()}
    for r in typed.limit(300).collect():
        d = docs[r.claim_id]
        assert d["claim_id"] == r.claim_id and d.get("account_no") == r.account_no
        assert d.get("charge") == r.charge
        assert d.get("date_of_service") == (r.date_of_service.isoformat() if r.date_of_service else None)
        assert d["payments"] == [x for x in (r.first_payment_amount, r.second_payment_amount,
                                            r.third_payment_amount, r.last_payment_amount) if x is not None]
        assert d["carrier"].get("name") == r.primary_insurance_carrier_name


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    from carebook.operators.claims import days_to_paid

    d = days_to_paid(claims_typed(read_table(spark, sf001, "claims"))).toPandas()
    for r in claims.days_to_pay_quantiles_approx(spark, sf001).collect():
        vals = sorted(d.loc[d.carrier.isna() if r.carrier is None else d.carrier == r.carrier, "days"])
        assert len(vals) == r.paid_claims
        slack = max(1, 0.01 * len(vals))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert v in vals and lo - slack <= q * len(vals) <= hi + slack


def test_key_check_counts(spark, sf001):
    got = {r.check: (r.violations, r.distinct_values, r.null_rows)
           for r in timecards.facility_key_check(spark, sf001).collect()}
    keys = {r.location_id for r in read_table(spark, sf001, "facilities").collect()}
    vals = [r.location_id for r in read_table(spark, sf001, "timecards").select("location_id").collect()]
    bad = [v for v in vals if v is not None and v not in keys]
    assert got["timecards.location_id"] == (len(bad), len(set(bad)), sum(v is None for v in vals))
    assert got["facilities.location_id"] == (0, 0, 0)
    assert len(got) == 7


def test_pay_summary_totals(spark, sf001):
    s = workforce.staff_pay_summary(spark, sf001).agg(*[F.sum(c).alias(c) for c in ("hours", "proportional_bonus")]).first()
    contrib = workforce.location_contribution(spark, sf001).agg(F.sum("location_hours")).first()[0]
    prop = workforce.bonus_proportional(spark, sf001).agg(F.sum("bonus_distributed")).first()[0]
    assert s.hours == pytest.approx(contrib) and s.proportional_bonus == pytest.approx(prop)


def test_medallion_gold_matches_silver(spark, sf001):
    gold = timecards.timecard_medallion(spark, sf001)
    checked = tc.timecard_quarantine(tc.timecard_current(read_table(spark, sf001, "timecards")),
                                     read_table(spark, sf001, "facilities"))
    silver = checked.filter("is_valid")
    assert gold.agg(F.sum("entries")).first()[0] == silver.count()
    assert gold.agg(F.sum("hours")).first()[0] == pytest.approx(silver.agg(F.sum("hours_rounded")).first()[0])


def test_facility_callback_summary_totals(spark, sf001):
    from carebook.operators import workforce as wf

    per_case = wf.shift_classification_per_case(read_table(spark, sf001, "case_log"),
                                                read_table(spark, sf001, "shifts")).toPandas()
    got = workforce.facility_callback_summary(spark, sf001).toPandas()
    assert got.callback_cases.sum() == (per_case.work_type == "Callback").sum()
    assert got.overtime_hours.sum() == pytest.approx(per_case.loc[per_case.work_type == "Overtime", "worked_hours"].sum())


def test_pay_code_changes_by_month(spark):
    d, ts = dt.date, dt.datetime
    rows = [
        (1, "Ann", "Lee", d(2024, 1, 7), d(2024, 1, 8), "L1", "call back", 8.0, 2.0, ts(2024, 1, 20), None),
        (2, "Ann", "Lee", d(2024, 1, 7), d(2024, 1, 9), "L1", "Regular", 8.0, 8.0, ts(2024, 1, 20), None),
        (3, "Ann", "Lee", d(2024, 1, 21), d(2024, 1, 22), "L1", None, 8.0, 1.0, ts(2024, 1, 30), None),
        (4, "Ann", "Lee", d(2024, 2, 4), d(2024, 2, 5), "L1", "CALLBACK ", 8.0, 3.0, ts(2024, 2, 10), None),
        (4, "Ann", "Lee", d(2024, 2, 4), d(2024, 2, 5), "L1", "CALLBACK ", 8.0, 4.0, ts(2024, 2, 12), None),  # corrected
        (5, "Ann", "Lee", d(2024, 2, 4), d(2024, 2, 6), "L1", "pto", 8.0, None, ts(2024, 2, 10), None),
        (6, "Ann", "Lee", d(2024, 4, 14), d(2024, 4, 15), "L1", None, 8.0, 5.0, ts(2024, 4, 20), None),
        (7, None, "Lee", d(2024, 4, 14), d(2024, 4, 15), "L1", "PTO", 8.0, 5.0, ts(2024, 4, 20), None),
    ]
    got = {r.month: r for r in tc.staff_pay_code_changes(spark.createDataFrame(rows, SCHEMAS["timecards"])).collect()}
    assert sorted(got) == ["2024-01", "2024-02", "2024-04"]
    jan, feb, apr = got["2024-01"], got["2024-02"], got["2024-04"]
    assert (jan.codes, jan.prev_month, jan.new_codes, jan.dropped_codes) == (["Callback", "Regular"], None,
                                                                            ["Callback", "Regular"], [])
    assert jan.hours_by_code == {"Callback": 2.0, "Regular": 8.0} and jan.watch_code_hours == 2.0
    assert (feb.codes, feb.prev_month, feb.new_codes, feb.dropped_codes, feb.kept_codes) == (
        ["Callback", "PTO"], "2024-01", ["PTO"], ["Regular"], ["Callback"])
    assert feb.hours_by_code == {"Callback": 4.0, "PTO": 0.0} and feb.watch_code_hours == 4.0
    assert (apr.codes, apr.prev_month, apr.new_codes, apr.dropped_codes, apr.kept_codes) == (
        [], "2024-02", [], ["Callback", "PTO"], [])
    assert apr.hours_by_code == {} and apr.watch_code_hours is None
