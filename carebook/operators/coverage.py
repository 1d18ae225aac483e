"""Staff on shift against clinical cases in progress, by location and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import at_time
from carebook.operators.workforce import shift_spans


def _last_moment() -> Column:
    """Spans cover their start but not their end."""
    return F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))


def _by_day(spans: DataFrame) -> DataFrame:
    """Spans cut at midnight: ``location_id``, ``day``, ``full_name``, ``is_case``, ``start`` and ``end``."""
    usable = spans.where("location_id is not null and start < end")
    days = usable.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(_last_moment()))))
    midnight = F.col("day").cast("timestamp_ntz")
    return days.select("location_id", "day", "full_name", "is_case", F.greatest("start", midnight).alias("start"),
                       F.least("end", F.date_add("day", 1).cast("timestamp_ntz")).alias("end"))


def facility_hourly_coverage(shifts: DataFrame, cases: DataFrame) -> DataFrame:
    """Most staff, most cases and the worst shortfall of staff within each hour, per location.

    A sweep over start and end events: their running sums are the people and cases present until the
    next event, and a mark at every full hour carries them into it.  Spans are cut at midnight, so a
    busy location is split by day, and one shuffle on location and day serves all steps.  Of a person's
    overlapping shifts, each counts only where no earlier one did.
    """
    staffed = shift_spans(shifts).select(
        "location_id", "full_name", F.lit(False).alias("is_case"), F.col("shift_start").alias("start"), F.col("shift_end").alias("end"))
    start, end = at_time("dos", "start_time"), at_time("dos", "end_time")
    treated = cases.select(
        F.col("facility").alias("location_id"), F.lit(None).cast("string").alias("full_name"), F.lit(True).alias("is_case"),
        start.alias("start"), F.when(end < start, F.timestamp_add("DAY", F.lit(1), end)).otherwise(end).alias("end"))
    rows = _by_day(staffed.unionByName(treated)).repartition("location_id", "day")

    earlier = Window.partitionBy("location_id", "day", "full_name", "is_case").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.when(F.col("full_name").isNotNull(), F.max("end").over(earlier))
    pieces = rows.withColumn("start", F.greatest("start", covered)).where("start < end")

    def change(at: Column, by: int) -> Column:
        staff = F.when(F.col("full_name").isNotNull(), by).otherwise(0)
        treating = F.when(F.col("is_case"), by).otherwise(0)
        return F.struct(at.alias("at"), staff.alias("staff"), treating.alias("cases"), F.lit(by).alias("spans"))

    midnight = F.col("day").cast("timestamp_ntz")
    full_hours = F.transform(F.sequence(F.hour("start"), F.hour(_last_moment())),
                             lambda h: change(F.timestamp_add("HOUR", h, midnight), 0))
    changes = F.concat(F.array(change(F.col("start"), 1), change(F.col("end"), -1)), full_hours)
    # an end at midnight changes nothing within the day
    moments = pieces.select("location_id", "day", F.explode(changes).alias("e")).select("location_id", "day", "e.*").where(
        F.to_date("at") == F.col("day")).groupBy("location_id", "day", "at").agg(
        *[F.sum(c).alias(c) for c in ("staff", "cases", "spans")])
    until_now = Window.partitionBy("location_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = moments.select("location_id", "day", F.hour("at").alias("hour"),
                             *[F.sum(c).over(until_now).alias(c) for c in ("staff", "cases", "spans")])
    return present.groupBy("location_id", "day", "hour").agg(
        F.max("staff").alias("max_staff"), F.max("cases").alias("max_cases"),
        F.greatest(F.max(F.col("cases") - F.col("staff")), F.lit(0)).alias("shortfall"), F.max("spans").alias("spans"),
    ).where("spans > 0").select(
        "location_id", F.timestamp_add("HOUR", F.col("hour"), midnight).alias("hour_start"),
        "max_staff", "max_cases", "shortfall")


def duty_rest_audit(shifts: DataFrame, max_duty_hours: float = 24, min_rest_hours: float = 8) -> DataFrame:
    """Each person's unbroken duty periods over all locations, with those too long or begun with too little rest.

    Shifts that overlap or touch belong to one period.  One shuffle on the person serves all steps.
    """
    spans = shift_spans(shifts).where("full_name is not null and shift_start < shift_end")
    person = Window.partitionBy("full_name").orderBy("shift_start", "shift_end", "shift_id")
    earlier = person.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("shift_start") > F.max("shift_end").over(earlier), F.lit(True)).cast("int")
    numbered = spans.withColumn("_begins", begins).withColumn(
        "_period", F.sum("_begins").over(person.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = numbered.groupBy("full_name", "_period").agg(
        F.min("shift_start").alias("duty_start"), F.max("shift_end").alias("duty_end"), F.count("*").alias("shifts"),
        F.array_sort(F.collect_set("location_id")).alias("locations"))

    def hours(start: Column, end: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", start, end) / 3.6e9

    before = F.lag("duty_end").over(Window.partitionBy("full_name").orderBy("_period"))
    return periods.withColumns({
        "duty_hours": hours(F.col("duty_start"), F.col("duty_end")), "rest_hours": hours(before, F.col("duty_start")),
    }).select("full_name", "duty_start", "duty_end", "shifts", "locations", "duty_hours", "rest_hours",
              (F.col("duty_hours") > max_duty_hours).alias("too_long"),
              F.coalesce(F.col("rest_hours") < min_rest_hours, F.lit(False)).alias("short_rest"))
