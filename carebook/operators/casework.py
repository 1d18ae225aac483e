"""Case log for research and planning: a release without traceable rows, and forecasts of case hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import month_key
from carebook.operators.facilities import facility_hierarchy

#: Weeks held out before the forecast date, and weeks forecast from it on.
TEST_WEEKS, FUTURE_WEEKS = 8, 4
#: Spans of past weeks whose mean may be the forecast.
SPANS = (4, 8, 13, 26, 52)
_CELL = ["facility", "month", "provider_type"]


def research_release(cases: DataFrame, facilities: DataFrame, k: int = 5) -> DataFrame:
    """Every case with the ``place`` it may be released at, or null where it has to be withheld.

    A case is released at the lowest place up from its facility at which the cases still waiting there, of its
    month and provider type, cover at least ``k`` patients.  Cases of one facility, month and provider type
    share their fate, so only these cells climb the hierarchy, each with up to ``k`` of its patients: more are
    not needed to see that there are enough.
    """
    dated = cases.withColumn("month", month_key("dos"))
    of_cell = Window.partitionBy(*_CELL).orderBy("patient")
    cells = dated.where("facility is not null and dos is not null").select(*_CELL, "patient").distinct().withColumn(
        "nth", F.row_number().over(of_cell)).where(F.col("nth") <= k + 1).groupBy(*_CELL).agg(  # one may be null
        F.collect_set("patient").alias("patients"))

    places = facilities.select(F.col("location_id").alias("at"), F.col("level").alias("at_level"), "parent_location_id")
    state = cells.withColumn("at", F.col("facility")).withColumn("place", F.lit(None).cast("string")).withColumn(
        "place_level", F.lit(None).cast("string"))
    # once every walk has reached its top or a circle of places, the groups no longer change
    for _ in range((facility_hierarchy(facilities).agg(F.max(F.size("path"))).first()[0] or 0) + 1):
        waiting = Window.partitionBy("at", "month", "provider_type", F.col("place").isNull())
        known = state.join(places, "at", "left")
        there = F.size(F.array_distinct(F.flatten(F.collect_list("patients").over(waiting))))
        known = known.withColumn("free", F.col("place").isNull() & F.col("at_level").isNotNull() & (there >= k))
        state = known.select(
            *_CELL, "patients", F.when(F.col("at_level").isNotNull(), F.col("parent_location_id")).alias("at"),
            F.when(F.col("free"), F.col("at")).otherwise(F.col("place")).alias("place"),
            F.when(F.col("free"), F.col("at_level")).otherwise(F.col("place_level")).alias("place_level"))
    c, s = dated.alias("c"), state.alias("s")
    same = (F.col("c.facility") == F.col("s.facility")) & (F.col("c.month") == F.col("s.month")) & F.col(
        "c.provider_type").eqNullSafe(F.col("s.provider_type"))
    return c.join(s, same, "left").select("s.place", "s.place_level", "c.month", "c.provider_type",
                                          F.col("c.calculated_time").alias("case_hours"))


def weekly_hours(cases: DataFrame, as_of: dt.date) -> DataFrame:
    """Case hours of every facility in each week from its first known case up to ``as_of``, zero without cases."""
    week = F.date_trunc("week", "dos").cast("date")
    hours = cases.where(F.col("facility").isNotNull() & (F.col("dos") < F.lit(as_of))).groupBy(
        "facility", week.alias("week_start")).agg(F.coalesce(F.sum("calculated_time"), F.lit(0.0)).alias("hours"))
    # a test week is reported also where a facility's first case is later
    start = F.least(F.min("week_start"), F.lit(as_of - dt.timedelta(weeks=TEST_WEEKS)))
    grid = hours.groupBy("facility").agg(F.min("week_start").alias("first_week"), start.alias("start")).withColumn(
        "week_start", F.explode(F.sequence("start", F.lit(as_of - dt.timedelta(weeks=1)), F.expr("interval 7 days"))))
    return grid.join(hours, ["facility", "week_start"], "left").select(
        "facility", "first_week", "week_start", F.coalesce("hours", F.lit(0.0)).alias("hours"))


def mean_hours(weekly: DataFrame, before: dt.date, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per facility, mean weekly hours over each span of weeks that ends at ``before``, and those of the ``last`` week.

    Weeks before a facility's first case are left out; a facility without earlier cases gets 0.
    """
    def mean(weeks: int):
        inside = (F.col("week_start") >= F.lit(before - dt.timedelta(weeks=weeks))) & (F.col("week_start") >= F.col("first_week"))
        return F.coalesce(F.avg(F.when(inside & (F.col("week_start") < F.lit(before)), F.col("hours"))), F.lit(0.0))

    return weekly.groupBy("facility").agg(*[mean(n).alias(f"mean_{n}") for n in spans], mean(1).alias("last"))


def best_span(weekly: DataFrame, before: dt.date) -> int:
    """The span whose mean would have forecast the ``TEST_WEEKS`` weeks ahead of ``before`` with the least squared error."""
    start = before - dt.timedelta(weeks=TEST_WEEKS)
    known = weekly.where((F.col("week_start") >= F.lit(start)) & (F.col("week_start") < F.lit(before)))
    errors = known.join(mean_hours(weekly, start), "facility").agg(
        *[F.avg((F.col("hours") - F.col(f"mean_{n}")) ** 2).alias(str(n)) for n in SPANS]).first()
    return min(SPANS, key=lambda n: (errors[str(n)] or 0.0, -n))


def case_hours_forecast(cases: DataFrame, as_of: dt.date) -> DataFrame:
    """Held-out and coming weeks of every facility: actual and predicted hours, and those of repeating the last week.

    A prediction is the facility's mean over the span that did best in the weeks before; it sees only cases
    before the first week that it is for.
    """
    weekly = weekly_hours(cases, as_of)
    cutoff = as_of - dt.timedelta(weeks=TEST_WEEKS)

    def predicted(before: dt.date) -> DataFrame:
        span = best_span(weekly, before)
        return mean_hours(weekly, before, (span,)).select("facility", F.col(f"mean_{span}").alias("predicted_hours"), "last")

    test = weekly.where(F.col("week_start") >= F.lit(cutoff)).join(predicted(cutoff), "facility").select(
        "facility", "week_start", F.lit("test").alias("split"), F.col("hours").alias("actual_hours"), "predicted_hours", "last")
    coming = F.explode(F.array(*[F.lit(as_of + dt.timedelta(weeks=n)) for n in range(FUTURE_WEEKS)]))
    future = predicted(as_of).select(
        "facility", coming.alias("week_start"), F.lit("future").alias("split"), F.lit(None).cast("double").alias("actual_hours"),
        "predicted_hours", "last")
    return test.unionByName(future)
