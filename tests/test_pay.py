"""Latest-earlier-row joins against brute force, and rules of the pay jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carebook.operators.coverage import facility_hourly_coverage
from carebook.operators.crosswalk import staff_name_crosswalk
from carebook.operators.joins import latest_before
from carebook.operators.pay import payroll_register, retro_pay_adjustments
from carebook.plans.pay import write_payroll
from carebook.session import fresh_path
from carebook.sources.tables import SCHEMAS

DAY = dt.date(2024, 3, 3)  # a Sunday


@pytest.mark.parametrize("salts", [1, 5])
def test_latest_earlier_row_equals_brute_force(spark, salts):
    pick = random.Random(salts)
    left = [(i, pick.choice(["a", "b", "c", None]), pick.choice([None, *range(20)])) for i in range(300)] + [(0, "a", 5)] * 2
    right = [(pick.choice(["a", "b", None]), pick.choice([None, *range(3, 18)]), n, pick.choice([None, 1.5, 2.5])) for n in range(60)]
    got = latest_before(
        spark.createDataFrame(left, "id int, k string, at int"), spark.createDataFrame(right, "k string, since int, n int, v double"),
        ["k"], "at", "since", ["n", "v"], ["n"], salts)
    expected = []
    for row in left:
        earlier = [r for r in right if None not in (row[1], row[2], r[1]) and r[0] == row[1] and r[1] <= row[2]]
        expected.append((*row, *(max(earlier, key=lambda r: r[1:3])[2:] if earlier else (None, None))))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def entries(spark, rows):
    """Time entries from (entry id, first name, day of work, hours, load time)."""
    return spark.createDataFrame(
        [(i, name, "Lee", DAY, day, "L1", "Regular", 0.0, hours, loaded, None) for i, name, day, hours, loaded in rows],
        SCHEMAS["timecards"])


def rates(spark, rows):
    return spark.createDataFrame([(n, name, " Lee", since, rate) for n, (name, since, rate) in enumerate(rows)], SCHEMAS["pay_rates"])


def test_weekly_overtime_and_rerun_of_one_period(spark):
    loaded = dt.datetime(2024, 4, 1)
    worked = [(d, "Ann", DAY + dt.timedelta(days=d), 12.0, loaded) for d in range(5)]  # 60 hours, Sunday to Thursday
    worked += [(9, "Ann", DAY + dt.timedelta(days=7), 30.0, loaded), (10, "Bo", DAY, 50.0, loaded)]
    pay = payroll_register(entries(spark, worked), rates(spark, [("Ann", DAY, 10.0), ("Ann", DAY + dt.timedelta(days=3), 20.0)]))
    rows = {r.full_name: r for r in pay.collect()}
    ann, bo = rows["Ann Lee"], rows["Bo Lee"]
    assert (ann.hours, ann.overtime_hours, ann.wages, ann.unpriced_hours) == (90, 20, 12 * 70 + 600, 0)
    assert ann.overtime_premium == pytest.approx(0.5 * 14 * 20) and ann.gross_pay == ann.wages + ann.overtime_premium
    assert (bo.hours, bo.overtime_hours, bo.gross_pay, bo.unpriced_hours) == (50, 0, 0, 50)

    path = fresh_path(spark, "payroll-test")
    later = spark.createDataFrame([(*ann[:1], DAY + dt.timedelta(days=14), *ann[2:])], pay.schema)
    write_payroll(pay.unionByName(later), path)
    write_payroll(pay.where("full_name = 'Ann Lee'"), path)
    left = spark.read.parquet(path).select("full_name", "pay_period_start").collect()
    assert sorted(map(tuple, left)) == [("Ann Lee", DAY), ("Ann Lee", DAY + dt.timedelta(days=14))]


def test_late_corrections_are_the_difference_of_two_states(spark):
    closed = dt.datetime(2024, 4, 1)
    before, after = closed, closed + dt.timedelta(seconds=1)
    worked = [(1, "Ann", DAY, 8.0, before), (1, "Ann", DAY, 10.0, after),  # corrected late
              (2, "Ann", DAY, 5.0, after), (3, "Ann", DAY, 9.0, before),  # late and in time
              (4, "Bo", DAY, 7.0, before), (4, "Ann", DAY, 7.0, after)]  # moved to another person
    got = retro_pay_adjustments(entries(spark, worked), rates(spark, [("Ann", DAY, 10.0)]), closed).drop("pay_period_start")
    assert sorted(map(tuple, got.collect())) == [("Ann Lee", 3, 8.0, 22.0, 80.0, 220.0, 140.0), ("Bo Lee", 1, 7.0, 0.0, 0.0, 0.0, 0.0)]


def test_hourly_coverage_over_midnight_and_double_shifts(spark):
    monday = DAY + dt.timedelta(days=1)

    def shift(i, name, start, end, last=DAY):
        return (i, name, "Lee", "L1", None, DAY, start, last, end, 0.0, None)

    def case(i, start, end):
        return (i, DAY, "L1", "p", None, None, None, "s", start, end, None, "f", 1, None)

    shifts = [shift(1, "Ann", "22:30", "01:00", monday), shift(2, " Ann", "23:00", "23:30"), shift(3, "Bo", "23:00", "23:15"),
              shift(4, "Bo", "23:15", "24:00"), shift(5, "Bo", "09:00", "09:00")]
    cases = [case(1, "23:10", "00:20"), case(2, "23:15", "23:20"), case(3, "21:00", "21:01"), case(4, "7:00", "7:00"), case(5, None, "8:00")]
    got = facility_hourly_coverage(spark.createDataFrame(shifts, SCHEMAS["shifts"]), spark.createDataFrame(cases, SCHEMAS["case_log"]))
    assert sorted((r.hour_start.day, r.hour_start.hour, *r[2:]) for r in got.collect()) == [
        (3, 21, 0, 1, 1), (3, 22, 1, 0, 0), (3, 23, 2, 2, 1), (4, 0, 1, 1, 0)]


def test_spellings_of_a_person_share_a_key(spark):
    def names(*values):
        return spark.createDataFrame([(v,) for v in values], "stored_name string")

    rows = staff_name_crosswalk({
        "timecards": names("Ana Díaz", "Ana Díaz", "J Roe", None, "  "),
        "case_log": names("Ana Díaz", " ANA  M.  Díaz ", "ana p q díaz", "Ana Diaz", "Ana Mo Díaz", "J. Roe", "roe", "J  K Roe")})
    assert sorted((r.source, r.stored_name, r.person_key, r.uses, r.timecard_match) for r in rows.collect()) == sorted([
        ("timecards", "Ana Díaz", "ana díaz", 2, "exact"), ("timecards", "J Roe", "j roe", 1, "exact"),
        ("case_log", "Ana Díaz", "ana díaz", 1, "exact"), ("case_log", " ANA  M.  Díaz ", "ana díaz", 1, "variant"),
        ("case_log", "ana p q díaz", "ana díaz", 1, "variant"), ("case_log", "Ana Diaz", "ana diaz", 1, "none"),
        ("case_log", "Ana Mo Díaz", "ana mo díaz", 1, "none"), ("case_log", "J. Roe", "j. roe", 1, "none"),
        ("case_log", "roe", "roe", 1, "none"), ("case_log", "J  K Roe", "j roe", 1, "variant")])
