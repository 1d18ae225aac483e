"""Bonus allocation and shift classification on small hand-checked inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from carebook.operators import workforce as wf
from carebook.sources.tables import SCHEMAS

D = dt.date


def timecards(spark, rows):
    """rows: (last_name, period_start, location, code, schedule, rounded); first name is 'Staff'."""
    data = [
        (i, "Staff", last, start, start, loc, code, float(s) if s is not None else None,
         float(r) if r is not None else None, dt.datetime(2024, 8, 1), None)
        for i, (last, start, loc, code, s, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMAS["timecards"])


PROPORTIONAL_ROWS = [
    ("Ivers", D(2023, 9, 3), "N1", "Regular", 0, 6), ("Ivers", D(2023, 9, 3), "N2", "CALL", 2, 0),
    ("Juno", D(2023, 10, 1), "N1", "Regular", 0, 5), ("Juno", D(2023, 10, 1), "N3", "CALL", 6, 0),
    ("Kost", D(2023, 10, 15), "N4", "Regular", 0, 9),
    ("Lund", D(2023, 11, 12), "N2", "CALL", 1, 0), ("Lund", D(2023, 11, 12), "N3", "Regular", 0, 1),
    ("Lund", D(2023, 11, 12), "N4", "Regular", 0, 1),
]
BONUSES = {"Ivers": 320, "Juno": 250, "Kost": 90, "Lund": 75}
EXPECTED = {  # (last, location) -> (location_hours, total_hours, percentage, distributed)
    ("Ivers", "N1"): (6, 8, 75.00, 240.00), ("Ivers", "N2"): (2, 8, 25.00, 80.00),
    ("Juno", "N1"): (5, 11, 45.45, 113.62), ("Juno", "N3"): (6, 11, 54.55, 136.38),
    ("Kost", "N4"): (9, 9, 100.00, 90.00),
    ("Lund", "N2"): (1, 3, 33.33, 25.00), ("Lund", "N3"): (1, 3, 33.33, 25.00), ("Lund", "N4"): (1, 3, 33.33, 25.00),
}


def awards(spark, amounts):
    rows = [(i, "Staff", last, float(v) if v is not None else None) for i, (last, v) in enumerate(amounts.items())]
    return spark.createDataFrame(rows, SCHEMAS["bonus_awards"])


def test_proportional_split_matches_hand_results(spark):
    out = wf.bonus_proportional(timecards(spark, PROPORTIONAL_ROWS), awards(spark, BONUSES)).collect()
    got = {(r.staff_last_name, r.location_id): (r.location_hours, r.total_hours, r.location_percentage,
                                                r.bonus_distributed) for r in out}
    assert len(out) == 8
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v), k


def test_tie_rounds_half_to_even(spark):
    out = wf.bonus_proportional(timecards(spark, PROPORTIONAL_ROWS), awards(spark, {"Juno": 250})).filter(
        "staff_last_name = 'Juno' AND location_id = 'N1'").collect()
    assert out[0].bonus_distributed == 113.62


def test_proportional_edge_cases(spark):
    rows = [
        ("N", D(2024, 6, 1), "LOC1", None, 2, 2),          # null pay code is kept
        ("N", D(2024, 6, 1), None, "Regular", 2, 2),       # null location is dropped
        ("Z", D(2024, 6, 1), "LOC1", "Regular", 0, 0),     # zero total -> null percentage
        ("M", D(2024, 6, 1), "LOC1", "Regular", 1, 1),     # two months -> paid twice
        ("M", D(2024, 7, 1), "LOC1", "Regular", 1, 1),
        ("K", D(2024, 6, 1), "LOC1", "Callback", 0, 5),    # 'Callback' is not 'call back'
        ("K", D(2024, 6, 1), "LOC2", "call back", 0, 5),   # excluded
        ("Q", D(2024, 6, 1), "LOC1", "Regular", 0, 3),     # no award -> null amount
    ]
    out = wf.bonus_proportional(timecards(spark, rows), awards(spark, {"N": 10, "Z": 10, "M": 10, "K": 10})).collect()
    by = {(r.staff_last_name, r.month, r.location_id): r for r in out}
    assert by[("N", "2024-06", "LOC1")].location_percentage == 100.0
    assert not any(k[2] is None for k in by)
    assert by[("Z", "2024-06", "LOC1")].location_percentage is None
    assert by[("Z", "2024-06", "LOC1")].bonus_distributed is None
    assert by[("M", "2024-06", "LOC1")].bonus_distributed == 10.0 and by[("M", "2024-07", "LOC1")].bonus_distributed == 10.0
    assert ("K", "2024-06", "LOC1") in by and ("K", "2024-06", "LOC2") not in by
    assert by[("Q", "2024-06", "LOC1")].award_id is None and by[("Q", "2024-06", "LOC1")].bonus_distributed is None


def facility_bonuses(spark, rows):
    data = [(i, name, fac, typ, eff, float(a) if a is not None else None) for i, (name, fac, typ, eff, a) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["facility_bonuses"])


def test_facility_split_pays_one_location_and_shares_the_rest(spark):
    worked = timecards(spark, [
        ("Ostrom", D(2023, 3, 5), "W7", "Regular", 0, 11.5), ("Ostrom", D(2023, 3, 5), "W8", "Call", 3, 0),
        ("Ostrom", D(2023, 3, 19), "W9", "PTO", 0, 7.25), ("Ostrom", D(2023, 3, 19), "W2", None, 0, 4),
        ("Ostrom", D(2023, 3, 19), "W7", "Regular", 0, 1)])
    awarded = facility_bonuses(spark, [
        ("Staff Ostrom\t", "W8", "Referral", D(2023, 3, 30), 455), ("Staff Ostrom", None, "Preceptor", D(2023, 3, 2), 91),
        ("Staff Ostrom", None, "Preceptor", D(2023, 4, 2), 91)])  # nothing worked in April
    paid = {(r.location_id, r.bonus_type, r.location_hours, r.bonus_distributed, r.allocation_method)
            for r in wf.bonus_by_facility(worked, awarded).collect()}
    assert paid == {("W8", "Referral", 3, 455, wf.METHOD_EXACT)} | {
        (place, "Preceptor", hours, 30.33, wf.METHOD_EQUAL) for place, hours in (("W7", 12.5), ("W9", 7.25), ("W2", 4))}


def test_facility_split_money_losing_cases_and_thirds(spark):
    t = timecards(spark, [("A", D(2024, 6, 1), "LOC1", "Regular", 1, 1), ("A", D(2024, 6, 1), "LOC2", "Regular", 1, 1),
                          ("A", D(2024, 6, 1), "LOC3", "Regular", 1, 1), ("B", D(2024, 6, 1), "LOC1", "Regular", 1, 1)])
    b = facility_bonuses(spark, [
        ("Staff A", None, "Incentive", D(2024, 6, 1), 100),      # 100 over three locations
        ("Staff A", "LOC9", "Retention", D(2024, 6, 1), 50),     # facility never worked: dropped
        ("Staff B", "LOC1", "Retention", D(2024, 6, 1), 70),     # exact match ...
        ("Staff B", None, "Referral", D(2024, 6, 1), 30),        # ... leaves no location: dropped
        ("Staff A", None, "Sign-On", D(2024, 6, 1), 60),         # two of one type share a divisor
        ("Staff A", None, "Sign-On", D(2024, 6, 1), 60),
        ("Staff A", None, None, D(2024, 6, 1), 10),              # null type: null amount
    ])
    alloc = wf.bonus_by_facility(t, b)
    rows = alloc.collect()
    inc = [r.bonus_distributed for r in rows if r.bonus_type == "Incentive"]
    assert sorted(inc) == [33.33, 33.33, 33.33]
    assert not [r for r in rows if r.award_id in (1, 3)]
    sign_on = [r.bonus_distributed for r in rows if r.bonus_type == "Sign-On"]
    assert len(sign_on) == 6 and all(v == 10.0 for v in sign_on)
    assert all(r.bonus_distributed is None for r in rows if r.bonus_type is None)
    rec = {r.award_id: r for r in wf.bonus_reconciliation(b, alloc).collect()}
    assert rec[1].status == "unpaid" and rec[3].status == "unpaid"
    assert rec[0].status == "paid" and rec[2].status == "paid"
    assert rec[4].status == "short" and rec[4].paid_amount == pytest.approx(30.0)
    total_paid = sum(r.paid_amount for r in rec.values())
    assert total_paid == pytest.approx(sum(r.bonus_distributed or 0 for r in rows))


def shifts(spark, rows):
    data = [(i, "Staff", last, loc, f"{loc} RN", sd, st, ed, et, float(h), code)
            for i, (last, loc, sd, st, ed, et, h, code) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["shifts"])


def cases(spark, rows):
    data = [(i, dos, fac, pt, p1, p2, "CRNA", "Dr X", s, e, float(h), "f.pdf", 1, None)
            for i, (pt, dos, fac, p1, p2, s, e, h) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["case_log"])


SHIFT_ROWS = [
    ("P", "U1", D(2024, 9, 10), "06:00", D(2024, 9, 10), "14:00", 8, "Bonus"),
    ("R", "U2", D(2024, 9, 11), "19:00", D(2024, 9, 12), "07:00", 12, "Callback"),
    ("R", "U2", D(2024, 9, 13), "19:00", D(2024, 9, 14), "07:00", 12, "Callback"),
]
CASE_ROWS = [
    ("K1", D(2024, 9, 10), "U1", "Staff P", None, "07:00", "08:30", 1.5),
    ("K2", D(2024, 9, 12), "U2", "Staff R", None, "01:00", "02:30", 1.5),
    ("K3", D(2024, 9, 12), "U2", "Staff R", "Staff P", "04:00", "06:00", 2.0),
]


def test_shift_classification_matches_hand_results(spark):
    out = wf.shift_classification(cases(spark, CASE_ROWS), shifts(spark, SHIFT_ROWS)).collect()
    # each case lies inside one of the two shifts and outside the other
    assert sorted((r.patient, r.work_type, r.start_date, r.worked_hours) for r in out) == [
        ("K2", "Callback", D(2024, 9, 11), 1.5), ("K2", "Overtime", D(2024, 9, 13), 1.5),
        ("K3", "Callback", D(2024, 9, 11), 2.0), ("K3", "Overtime", D(2024, 9, 13), 2.0)]


def test_per_case_keeps_only_callbacks_here(spark):
    out = wf.shift_classification_per_case(cases(spark, CASE_ROWS), shifts(spark, SHIFT_ROWS)).collect()
    assert sorted(r.patient for r in out) == ["K2", "K3"]
    assert all(r.work_type == "Callback" and r.containing_shifts == 1 and r.matched_shifts == 2 for r in out)


def test_shift_classification_edge_cases(spark):
    sh = shifts(spark, [
        ("E", "LOC1", D(2024, 6, 3), "08:00", D(2024, 6, 3), "12:00", 4, "Bonus"),
        ("F", "LOC1", D(2024, 6, 3), "08:00", D(2024, 6, 3), "12:00", 4, None),
        ("G", "LOC1", D(2024, 6, 3), "22:00", D(2024, 6, 4), "06:00", 8, "Regular"),
        ("H", "LOC1", D(2024, 6, 3), "8:00", D(2024, 6, 3), "12:00", 4, "Regular"),
    ])
    cs = cases(spark, [
        ("Q1", D(2024, 6, 3), "LOC9", "Staff E", None, "09:00", "10:00", 1.0),     # no shift at that facility
        ("Q2", D(2024, 6, 3), "LOC1", "Staff E", None, "13:00", "14:00", 1.0),     # outside a Bonus shift
        ("Q3", D(2024, 6, 3), "LOC1", "Staff F", None, "11:00", "13:00", 2.0),     # partial overlap
        ("Q4", D(2024, 6, 3), "LOC1", "Staff F J Doe", None, "09:00", "10:00", 1.0),  # three words
        ("Q5", D(2024, 6, 3), "LOC1", " Staff   F ", None, "09:00", "10:00", 1.0),  # null code, spaces
        ("Q6", D(2024, 6, 3), "LOC1", "Staff G", None, "23:30", "00:30", 1.0),     # crosses midnight: no rollover, so it ends before it starts
        ("Q7", D(2024, 6, 3), "LOC1", "Staff H", None, "09:00", None, 1.0),        # no end time
    ])
    out = {(r.patient, r.work_type) for r in wf.shift_classification(cs, sh).collect()}
    assert out == {("Q2", "Overtime"), ("Q3", "Overtime"), ("Q5", "Callback"), ("Q6", "Callback")}
    per = {r.patient: r.work_type for r in wf.shift_classification_per_case(cs, sh).collect()}
    assert per == {"Q2": "Overtime", "Q3": "Overtime", "Q5": "Callback", "Q6": "Callback"}
