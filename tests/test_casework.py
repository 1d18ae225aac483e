"""The research release against a plain climb row by row, and the laws of the forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carebook.operators.casework import case_hours_forecast, research_release
from carebook.plans import casework
from carebook.sources.tables import SCHEMAS, read_table


def climb(cases, parents, levels, k):
    """Released rows by the rule itself: group, release, move up, until nothing can change."""
    waiting = [(c.facility, c) for c in cases if c.dos and c.facility in parents]
    out = []
    for _ in range(len(parents) + 1):
        patients = defaultdict(set)
        for place, c in waiting:
            patients[place, c.dos.strftime("%Y-%m"), c.provider_type].add(c.patient)
        rest = []
        for place, c in waiting:
            month = c.dos.strftime("%Y-%m")
            if len(patients[place, month, c.provider_type]) >= k:
                out.append((place, levels[place], month, c.provider_type, c.calculated_time))
            elif parents[place] in parents:
                rest.append((parents[place], c))
        waiting = rest
        if not waiting:
            break
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_release_equals_the_rule_row_by_row(spark, request, folder):
    data = request.getfixturevalue(folder)
    places = read_table(spark, data, "facilities").collect()
    expected = climb(read_table(spark, data, "case_log").collect(), {p.location_id: p.parent_location_id for p in places},
                     {p.location_id: p.level for p in places}, 5)
    assert expected and sorted(map(tuple, casework.case_research_release(spark, data).collect()), key=str) == expected


def case(i, place, patient, day=dt.date(2024, 5, 6), kind="MD", hours=1.0):
    return (i, day, place, patient, None, None, kind, None, None, None, hours, None, None, None)


def test_places_in_a_circle_end(spark):
    places = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("d", "gone")], "location_id string, parent_location_id string")
    rows = [case(1, "a", "p"), case(2, "b", "q"), case(3, "c", "r"), case(4, "d", "s"), case(5, "d", "t"), case(6, "d", "t", kind=None),
            case(7, "c", "p"), case(8, None, "u"), case(9, "x", "v"), case(10, "a", "w", None)]
    cases = spark.createDataFrame(rows, SCHEMAS["case_log"])
    got = research_release(cases, places.withColumn("level", F.lit("unit")), 2)
    assert sorted((r.place, r.provider_type) for r in got.collect() if r.place) == [("c", "MD")] * 2 + [("d", "MD")] * 2
    assert got.count() == len(rows)


def test_forecast_beats_the_last_week_and_sees_no_later_case(spark, sf001):
    rows = casework.case_hours_forecast(spark, sf001).collect()
    cases = read_table(spark, sf001, "case_log")
    known = cases.where("facility is not null and dos < '2024-12-30'")
    assert len(rows) == len({(r.facility, r.week_start) for r in rows}) == 12 * known.select("facility").distinct().count()
    assert all(0 <= r.predicted_hours < float("inf") and r.week_start.weekday() == 0 for r in rows)
    total = known.where("dos >= '2024-11-04'").agg(F.sum("calculated_time")).first()[0]
    assert sum(r.actual_hours for r in rows if r.split == "test") == pytest.approx(total)

    full = case_hours_forecast(cases, dt.date(2024, 12, 30)).where("split = 'test'")
    error, naive = full.agg(F.avg((F.col("actual_hours") - F.col("predicted_hours")) ** 2),
                            F.avg((F.col("actual_hours") - F.col("last")) ** 2)).first()
    assert error < naive
    later = cases.withColumn("calculated_time", F.when(F.col("dos") >= "2024-11-04", F.col("calculated_time") * 50).otherwise(F.col("calculated_time")))
    changed = case_hours_forecast(later, dt.date(2024, 12, 30)).where("split = 'test'")
    columns = ["facility", "week_start", "predicted_hours"]
    assert {tuple(r) for r in changed.select(columns).collect()} == {tuple(r) for r in full.select(columns).collect()}
