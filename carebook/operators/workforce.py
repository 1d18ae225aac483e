"""Workforce pay: hours per location, bonus allocation and shift classification.

Staff are known only by name, so joins are on names as exported.  Two name
forms occur: the raw ``staff_first_name``/``staff_last_name`` pair (used by the
proportional split, which keeps case and spaces) and ``full_name`` built from
the stripped parts (used by the facility split and the schedule comparisons).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import at_time, month_key
from carebook.functions.numbers import round_half_even, safe_div, sum_or_zero
from carebook.functions.text import exclude_codes, full_name, strip_ws, two_word_name
from carebook.operators.joins import salted_join

# Pay codes that are not worked time and are left out of the proportional split.
EXCLUDED_PAY_CODES = ("bonus", "call back", "expenses")
# Pay code whose hours are the scheduled duration rather than the rounded punch.
CALL_CODE = "CALL"
BONUS_CODE = "BONUS"
METHOD_EXACT = "Exact Facility Match"
METHOD_EQUAL = "Equal Distribution (Facility=null)"

STAFF = ["staff_first_name", "staff_last_name"]
CONTRIBUTION_KEYS = [*STAFF, "month", "location_id"]


def effective_hours() -> Column:
    """Scheduled hours for code ``CALL`` (exact, upper-cased), else rounded hours."""
    return F.when(F.upper(F.col("pay_code")) == CALL_CODE, F.col("schedule_hours")).otherwise(
        F.col("hours_rounded")
    )


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def location_contribution(timecards: DataFrame, codes: Iterable[str] = EXCLUDED_PAY_CODES) -> DataFrame:
    """Hours per staff member, month and location, with the location's share.

    The aggregate shuffles on all four keys after a map-side partial sum; the
    person-month total is a window over the (much smaller) aggregate.
    """
    rows = exclude_codes(timecards, "pay_code", codes).select(
        *STAFF, month_key("pay_period_start").alias("month"), "location_id", effective_hours().alias("h")
    )
    hours = rows.filter(_not_null(*CONTRIBUTION_KEYS)).groupBy(*CONTRIBUTION_KEYS).agg(
        sum_or_zero("h").alias("location_hours")
    )
    person_month = Window.partitionBy(*STAFF, "month")
    with_total = hours.withColumn("total_hours", F.sum("location_hours").over(person_month))
    pct = F.when(
        F.col("total_hours") != 0,
        round_half_even(safe_div("location_hours", "total_hours") * F.lit(100.0)),
    )
    return with_total.select(*CONTRIBUTION_KEYS, "location_hours", "total_hours", pct.alias("location_percentage"))


def bonus_proportional(timecards: DataFrame, awards: DataFrame) -> DataFrame:
    """Split every flat award over the locations of each month worked.

    The amount uses the already rounded percentage, so shares need not add up
    to the award; an award with no month is paid again in every month.
    """
    contrib = location_contribution(timecards)
    a = awards.select("award_id", *STAFF, "bonus")
    joined = contrib.join(a, STAFF, "left")
    amount = round_half_even(F.col("bonus") * F.col("location_percentage") / F.lit(100.0))
    return joined.select(
        *CONTRIBUTION_KEYS, "location_hours", "total_hours", "location_percentage",
        "award_id", "bonus", amount.alias("bonus_distributed"),
    )


def facility_hours(timecards: DataFrame) -> DataFrame:
    """Hours per stripped full name, month and location (no code exclusion)."""
    rows = timecards.select(
        full_name("staff_first_name", "staff_last_name").alias("full_name"),
        month_key("pay_period_start").alias("month"),
        "location_id",
        effective_hours().alias("h"),
    )
    keys = ["full_name", "month", "location_id"]
    return rows.filter(_not_null(*keys)).groupBy(*keys).agg(sum_or_zero("h").alias("location_hours"))


def bonus_by_facility(timecards: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Pay a facility bonus in full at its facility; split a facility-less one
    equally over the person's locations that month not matched by any exact bonus."""
    hours = facility_hours(timecards)
    b = bonuses.select(
        "award_id", strip_ws("name").alias("full_name"), "facility", "bonus_type",
        month_key("effective_date").alias("month"), "total_amount",
    )
    exact = b.filter(F.col("facility").isNotNull()).join(
        hours.withColumnRenamed("location_id", "facility"), ["full_name", "month", "facility"]
    ).select(
        "award_id", "full_name", "month", F.col("facility").alias("location_id"), "facility",
        "bonus_type", "location_hours", "total_amount",
        F.when(F.col("bonus_type").isNotNull(), F.col("total_amount")).alias("bonus_distributed"),
        F.lit(METHOD_EXACT).alias("allocation_method"),
    )
    matched = exact.select("full_name", "month", "location_id").distinct()
    equal = (
        b.filter(F.col("facility").isNull())
        .join(hours, ["full_name", "month"])
        .join(matched, ["full_name", "month", "location_id"], "left_anti")
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("full_name", "month", "bonus_type"))
    paid = F.when(F.col("bonus_type").isNotNull(), round_half_even(F.col("total_amount") / n))
    equal = equal.select(
        "award_id", "full_name", "month", "location_id", "facility", "bonus_type",
        "location_hours", "total_amount", paid.alias("bonus_distributed"),
        F.lit(METHOD_EQUAL).alias("allocation_method"),
    )
    return exact.unionByName(equal)


def bonus_reconciliation(bonuses: DataFrame, allocation: DataFrame) -> DataFrame:
    """Awarded against paid per facility bonus: unpaid, short, over or paid."""
    paid = allocation.groupBy("award_id").agg(
        F.count(F.lit(1)).alias("allocated_rows"), F.sum("bonus_distributed").alias("_paid")
    )
    j = bonuses.join(paid, "award_id", "left")
    rows = F.coalesce(F.col("allocated_rows"), F.lit(0)).cast("long")
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0.0))
    diff = F.col("total_amount") - paid_amount
    status = (
        F.when(rows == 0, "unpaid")
        .when(F.col("total_amount").isNull(), "short")
        .when(F.abs(diff) <= F.lit(0.01) * rows, "paid")
        .when(diff > 0, "short")
        .otherwise("over")
    )
    return j.select(
        "award_id", "name", "facility", "bonus_type", "total_amount",
        paid_amount.alias("paid_amount"), rows.alias("allocated_rows"), diff.alias("difference"),
        status.alias("status"),
    )


# ---------------------------------------------------------------- case log and schedule

def provider_rows(cases: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per case and non-null provider column, with the name checked.

    Columns: ``case_id, provider_role, raw_name, trimmed, is_valid, first_name,
    last_name, full_name`` plus ``keep``.
    """
    ids = ["case_id", *[k for k in keep if k != "case_id"]]
    long = cases.unpivot(ids, ["provider", "provider_2"], "provider_role", "raw_name").filter(
        F.col("raw_name").isNotNull()
    )
    trimmed = strip_ws("raw_name")
    words = F.split(trimmed, r"(?U)\s+")
    valid = (F.length(trimmed) > 0) & (F.size(words) == 2)
    first = F.when(valid, words.getItem(0))
    last = F.when(valid, words.getItem(1))
    return long.select(
        *ids, "provider_role", "raw_name", trimmed.alias("trimmed"), valid.alias("is_valid"),
        first.alias("first_name"), last.alias("last_name"),
        F.when(valid, F.concat(first, F.lit(" "), last)).alias("full_name"),
    )


def case_providers(cases: DataFrame) -> DataFrame:
    """Valid provider rows with case start and end on the date of service."""
    keep = ["dos", "facility", "patient", "start_time", "end_time", "calculated_time"]
    rows = provider_rows(cases, keep).filter(F.col("is_valid"))
    return rows.select(
        "case_id", "provider_role", "full_name", "facility", "dos", "patient",
        at_time("dos", "start_time").alias("actual_start"),
        at_time("dos", "end_time").alias("actual_end"),
        F.col("calculated_time").alias("worked_hours"),
    )


def shift_spans(shifts: DataFrame) -> DataFrame:
    """Shifts with stripped full name and start/end timestamps."""
    return shifts.select(
        "shift_id", full_name("staff_first_name", "staff_last_name").alias("full_name"),
        "location_id", "task_name", "start_date", "start_time", "end_date", "end_time",
        "schedule_hours", "pay_code",
        at_time("start_date", "start_time").alias("shift_start"),
        at_time("end_date", "end_time").alias("shift_end"),
    )


def _not_bonus() -> Column:
    return F.coalesce(F.upper(F.col("pay_code")) != BONUS_CODE, F.lit(True))


def shift_classification(cases: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every case-provider and shift pair of equal name and facility, labelled
    ``Callback`` (inside a non-bonus shift) or ``Overtime`` (outside the shift).

    The output grain is the pair, so its size is quadratic per person and
    facility by definition; the join is a single equi-join on both keys.
    """
    p = case_providers(cases)
    s = shift_spans(shifts)
    pairs = p.join(s, (p.full_name == s.full_name) & (p.facility == s.location_id))
    known = (
        p.actual_start.isNotNull() & p.actual_end.isNotNull()
        & s.shift_start.isNotNull() & s.shift_end.isNotNull()
    )
    inside = (p.actual_start >= s.shift_start) & (p.actual_end <= s.shift_end)
    outside = (p.actual_start < s.shift_start) | (p.actual_end > s.shift_end)
    work_type = F.when(known & inside & _not_bonus(), "Callback").when(known & outside, "Overtime")
    return pairs.select(
        p.case_id, p.provider_role, s.shift_id, p.full_name, p.facility,
        p.dos.alias("service_date"), p.patient, p.actual_start, p.actual_end, p.worked_hours,
        s.task_name, s.start_date, s.start_time, s.end_date, s.end_time, s.schedule_hours,
        s.pay_code, work_type.alias("work_type"),
    ).filter(F.col("work_type").isNotNull())


def shift_classification_per_case(cases: DataFrame, shifts: DataFrame) -> DataFrame:
    """One label per case and provider.

    Never materialises all pairs: ``matched_shifts`` joins a per-person count of
    shifts, and containment joins only the shifts that cover the date of
    service (shifts exploded into the days they span, an exact bucketing since
    a containing shift must overlap that day).
    """
    p = case_providers(cases).filter(F.col("actual_start").isNotNull() & F.col("actual_end").isNotNull())
    s = shift_spans(shifts).filter(F.col("shift_start").isNotNull() & F.col("shift_end").isNotNull())
    counts = s.groupBy("full_name", F.col("location_id").alias("facility")).agg(
        F.count(F.lit(1)).alias("matched_shifts")
    )
    matched = p.join(counts, ["full_name", "facility"])
    days = s.select(
        "full_name", F.col("location_id").alias("facility"), "shift_start", "shift_end",
        _not_bonus().alias("not_bonus"),
        F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end"))).alias("dos"),
    )
    contain = (
        p.select("case_id", "provider_role", "full_name", "facility", "dos", "actual_start", "actual_end")
        .join(days, ["full_name", "facility", "dos"])
        .filter((F.col("actual_start") >= F.col("shift_start")) & (F.col("actual_end") <= F.col("shift_end")))
        .groupBy("case_id", "provider_role")
        .agg(F.count_if(F.col("not_bonus")).alias("_nb"), F.count_if(~F.col("not_bonus")).alias("_b"))
    )
    j = matched.join(contain, ["case_id", "provider_role"], "left")
    nb = F.coalesce(F.col("_nb"), F.lit(0)).cast("long")
    bonus_only = F.coalesce(F.col("_b"), F.lit(0)) > 0
    work_type = F.when(nb > 0, "Callback").when(bonus_only, None).otherwise("Overtime")
    return j.select(
        "case_id", "provider_role", "full_name", "facility", F.col("dos").alias("service_date"),
        "patient", "actual_start", "actual_end", "worked_hours", "matched_shifts",
        nb.alias("containing_shifts"), work_type.alias("work_type"),
    ).filter(F.col("work_type").isNotNull())


def timecard_case_match(timecards: DataFrame, cases: DataFrame, salts: int | None = None) -> DataFrame:
    """Time entries paired with the same person's cases at that location and day.

    The join key holds name, location and date, so a hot location is split by
    person and day; adaptive execution splits any remaining skewed partition.
    With ``salts`` the join is salted as well, for inputs where one
    name-location-day key itself carries a large share of the rows.
    """
    t = timecards.select(
        "entry_id", full_name("staff_first_name", "staff_last_name").alias("full_name"),
        "location_id", "work_date", "hours_rounded",
    )
    p = provider_rows(cases, ["dos", "facility", "calculated_time"]).filter(F.col("is_valid")).select(
        "case_id", "provider_role", "full_name", F.col("facility").alias("location_id"),
        F.col("dos").alias("work_date"), "calculated_time",
    )
    keys = ["full_name", "location_id", "work_date"]
    j = salted_join(t, p, keys, salts) if salts else t.join(p, keys)
    return j.select(
        "entry_id", "case_id", "provider_role", "full_name", "location_id", "work_date",
        "hours_rounded", "calculated_time",
    )


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Pairs of one person's shifts whose time ranges overlap.

    Shifts are exploded into the days they span and joined on name and day; a
    pair is emitted only on the day its overlap starts, so it appears once.
    """
    s = shift_spans(shifts).filter(F.col("shift_start").isNotNull() & F.col("shift_end").isNotNull())
    days = s.select(
        "shift_id", "full_name", "location_id", "shift_start", "shift_end",
        F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end"))).alias("day"),
    )
    a, b = days.alias("a"), days.alias("b")
    later_start = F.greatest(F.col("a.shift_start"), F.col("b.shift_start"))
    earlier_end = F.least(F.col("a.shift_end"), F.col("b.shift_end"))
    cond = (
        (F.col("a.full_name") == F.col("b.full_name"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.shift_id") < F.col("b.shift_id"))
        & (F.col("a.shift_start") < F.col("b.shift_end"))
        & (F.col("b.shift_start") < F.col("a.shift_end"))
        & (F.col("a.day") == F.to_date(later_start))
    )
    return a.join(b, cond).select(
        F.col("a.full_name").alias("full_name"),
        F.col("a.shift_id").alias("shift_id_a"),
        F.col("b.shift_id").alias("shift_id_b"),
        (F.col("a.location_id") == F.col("b.location_id")).alias("same_location"),
        F.timestamp_diff("MINUTE", later_start, earlier_end).alias("overlap_minutes"),
    )


def first_last_shift(shifts: DataFrame) -> DataFrame:
    """First, last and second shift per person, by partial aggregation only.

    ``min``/``max`` of ``(start, shift_id)`` structs aggregate map-side; the
    second shift is the minimum over the rows after the first, so no person's
    shifts are ever sorted or collected in one task.
    """
    s = shift_spans(shifts).filter(F.col("shift_start").isNotNull())
    key = F.struct("shift_start", "shift_id")
    ends = s.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("shifts"), F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    second = (
        s.join(ends.select("full_name", "_first"), "full_name")
        .filter(F.struct("shift_start", "shift_id") > F.col("_first"))
        .groupBy("full_name")
        .agg(F.min(F.struct("shift_start", "shift_id", "task_name")).alias("_second"))
    )
    j = ends.join(second, "full_name", "left")
    return j.select(
        "full_name", "shifts",
        F.col("_first.shift_id").alias("first_shift_id"), F.col("_first.shift_start").alias("first_start"),
        F.col("_last.shift_id").alias("last_shift_id"), F.col("_last.shift_start").alias("last_start"),
        F.col("_second.task_name").alias("second_task_name"),
    )
