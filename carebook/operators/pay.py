"""Hours priced at each person's pay rate: overtime cost, labour cost, late corrections and payroll.

A rate holds from its first day until the person's next one.  Hours are summed per person and day
before they meet the rates, so a name with very many entries brings few rows to the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions.dates import month_key, ntz_lit
from carebook.functions.numbers import safe_div, sum_or_zero
from carebook.functions.text import exclude_codes, full_name
from carebook.operators.joins import latest_before
from carebook.operators.timecards import latest_load, timecard_current
from carebook.operators.workforce import (
    EXCLUDED_PAY_CODES, bonus_by_facility, bonus_proportional, effective_hours, shift_classification_per_case,
)

#: Weekly hours above which overtime is paid, and the premium as a share of the week's average rate.
WEEKLY_HOURS, PREMIUM = 40.0, 0.5


def with_rates(rows: DataFrame, rates: DataFrame, day: str) -> DataFrame:
    """Rows with ``full_name`` and a day, with the ``hourly_rate`` that applied then (null if none did)."""
    known = rates.where("hourly_rate is not null").select(
        full_name("staff_first_name", "staff_last_name").alias("full_name"), "effective_from", "rate_id", "hourly_rate")
    return latest_before(rows, known, ["full_name"], day, "effective_from", ["hourly_rate"], ["rate_id"])


def overtime_cost_by_facility(cases: DataFrame, shifts: DataFrame, rates: DataFrame) -> DataFrame:
    """Overtime and callback cases, hours and cost per facility and month of service.

    Cost is hours times rate without premium; hours of people without a rate are ``unpriced_hours``.
    """
    keys = ["facility", "full_name", "service_date", "work_type"]
    daily = shift_classification_per_case(cases, shifts).groupBy(*keys).agg(
        F.count("*").alias("cases"), sum_or_zero("worked_hours").alias("hours"))
    priced = with_rates(daily, rates, "service_date").withColumn("cost", F.col("hours") * F.col("hourly_rate"))

    def of(work_type: str, column: str) -> Column:
        return F.when(F.col("work_type") == work_type, F.col(column))

    return priced.groupBy("facility", month_key("service_date").alias("month")).agg(
        *[measure for name in ("Overtime", "Callback") for measure in (
            F.coalesce(F.sum(of(name, "cases")), F.lit(0)).cast("long").alias(f"{name.lower()}_cases"),
            sum_or_zero(of(name, "hours")).alias(f"{name.lower()}_hours"),
            sum_or_zero(of(name, "cost")).alias(f"{name.lower()}_cost"))],
        sum_or_zero(F.when(F.col("hourly_rate").isNull(), F.col("hours"))).alias("unpriced_hours"))


def payable_entries(current: DataFrame) -> DataFrame:
    """Person, place, days and effective hours of entries whose pay code counts as worked time."""
    return exclude_codes(current, "pay_code", EXCLUDED_PAY_CODES).where("pay_period_start is not null").select(
        full_name("staff_first_name", "staff_last_name").alias("full_name"), "location_id", "pay_period_start", "work_date",
        effective_hours().alias("hours"))


def facility_labor_cost(timecards: DataFrame, rates: DataFrame, awards: DataFrame, bonuses: DataFrame,
                        cases: DataFrame) -> DataFrame:
    """Wages and both kinds of bonus per location and month, beside the clinical case hours done there.

    Every source is summed per location and month on its own; one more aggregation puts them together.
    """
    month = month_key("pay_period_start").alias("month")
    daily = payable_entries(timecard_current(timecards)).where("location_id is not null").groupBy(
        "location_id", month, "full_name", "work_date").agg(sum_or_zero("hours").alias("hours"))
    wages = with_rates(daily, rates, "work_date").groupBy("location_id", "month").agg(
        F.sum("hours").alias("hours"), F.sum(F.col("hours") * F.col("hourly_rate")).alias("wages"),
        F.sum(F.when(F.col("hourly_rate").isNull(), F.col("hours"))).alias("unpriced_hours"))

    def bonus(paid: DataFrame, name: str) -> DataFrame:
        return paid.groupBy("location_id", "month").agg(F.sum("bonus_distributed").alias(name))

    clinical = cases.groupBy(F.col("facility").alias("location_id"), month_key("dos").alias("month")).agg(
        F.sum("calculated_time").alias("case_hours")).dropna(subset=["location_id", "month"])
    parts = [wages, bonus(bonus_proportional(timecards, awards), "flat_bonus"),
             bonus(bonus_by_facility(timecards, bonuses), "facility_bonus")]
    union = clinical.withColumn("staffed", F.lit(False))
    for part in parts:
        union = union.unionByName(part.withColumn("staffed", F.lit(True)), allowMissingColumns=True)
    sums = ["hours", "wages", "unpriced_hours", "flat_bonus", "facility_bonus", "case_hours"]
    total = F.col("wages") + F.col("flat_bonus") + F.col("facility_bonus")
    return (union.groupBy("location_id", "month").agg(F.max("staffed").alias("staffed"), *[sum_or_zero(c).alias(c) for c in sums])
            .where("staffed").withColumn("total_cost", total)
            .select("location_id", "month", *sums[:5], "total_cost", "case_hours",
                    safe_div("total_cost", "case_hours").alias("cost_per_case_hour")))


def retro_pay_adjustments(timecards: DataFrame, rates: DataFrame, closed_at: dt.datetime, settled_days: int = 14) -> DataFrame:
    """Pay owed or to be recovered per person and pay period, from entries loaded after ``closed_at``.

    One aggregation over all loads gives each entry's state now and the state it was paid by.  Periods
    that started fewer than ``settled_days`` before the close had not been paid yet.
    """
    closed = ntz_lit(closed_at)
    states = timecards.groupBy("entry_id").agg(
        F.min(latest_load())["_row"].alias("now"),
        F.min(F.when(F.col("loaded_at") <= closed, latest_load()))["_row"].alias("paid"))
    changed = states.where(F.col("now.loaded_at") > closed).select(
        F.explode(F.array(F.struct(F.lit(True).alias("is_now"), F.col("now").alias("row")),
                          F.struct(F.lit(False).alias("is_now"), F.col("paid").alias("row")))).alias("state"))
    rows = changed.select("state.is_now", "state.row.*").where(
        F.col("pay_period_start") <= F.lit(closed_at.date() - dt.timedelta(days=settled_days)))
    rows = exclude_codes(rows, "pay_code", EXCLUDED_PAY_CODES).select(
        "entry_id", "is_now", full_name("staff_first_name", "staff_last_name").alias("full_name"), "pay_period_start",
        "work_date", effective_hours().alias("hours")).where("full_name is not null")
    priced = with_rates(rows, rates, "work_date").withColumn("pay", F.col("hours") * F.col("hourly_rate"))
    return priced.groupBy("full_name", "pay_period_start").agg(
        F.count_distinct("entry_id").alias("changed_entries"),
        *[sum_or_zero(F.when(F.col("is_now") == now, F.col(column))).alias(f"{column}_{name}")
          for column in ("hours", "pay") for name, now in (("paid", False), ("now", True))],
    ).withColumn("adjustment", F.col("pay_now") - F.col("pay_paid"))


def payroll_register(timecards: DataFrame, rates: DataFrame) -> DataFrame:
    """Gross pay per person and pay period, with a premium for weekly hours above ``WEEKLY_HOURS``.

    Weeks run from Sunday to Saturday.  Hours without a rate earn nothing and cause no overtime.
    """
    daily = payable_entries(timecard_current(timecards)).where("full_name is not null").groupBy(
        "full_name", "pay_period_start", "work_date").agg(sum_or_zero("hours").alias("hours"))
    priced = with_rates(daily, rates, "work_date")
    # Sunday is day 1 of the week
    sunday = F.date_sub("work_date", F.dayofweek("work_date") - 1).alias("week")
    weeks = priced.groupBy("full_name", "pay_period_start", sunday).agg(
        F.sum("hours").alias("hours"), sum_or_zero(F.col("hours") * F.col("hourly_rate")).alias("wages"),
        sum_or_zero(F.when(F.col("hourly_rate").isNotNull(), F.col("hours"))).alias("priced"))
    over = F.greatest(F.col("priced") - WEEKLY_HOURS, F.lit(0.0))
    premium = F.when(over > 0, PREMIUM * over * safe_div("wages", "priced"))
    return weeks.groupBy("full_name", "pay_period_start").agg(
        F.sum("hours").alias("hours"), F.sum(over).alias("overtime_hours"), F.sum("wages").alias("wages"),
        sum_or_zero(premium).alias("overtime_premium"), F.sum(F.col("hours") - F.col("priced")).alias("unpriced_hours"),
    ).select("full_name", "pay_period_start", "hours", "overtime_hours", "wages", "overtime_premium",
             (F.col("wages") + F.col("overtime_premium")).alias("gross_pay"), "unpriced_hours")


def facility_margin(typed: DataFrame, labor: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Collections against labour cost per month for each unit, and for the campus and region above it."""
    revenue = typed.where("date_of_service is not null").groupBy(
        F.col("location_of_service_name").alias("id"), month_key("date_of_service").alias("month")).agg(
        F.count("*").alias("claims"), F.sum("charge").alias("charge"), F.sum("total_payments_amount").alias("collected"))
    cost = labor.select(F.col("location_id").alias("id"), "month", F.col("total_cost").alias("labor_cost"), "unpriced_hours")
    above = hierarchy.select(F.col("location_id").alias("id"), F.array_distinct("path").alias("path"))
    counted = revenue.unionByName(cost, allowMissingColumns=True).join(above, "id", "left").withColumn(
        "location_id", F.explode(F.coalesce("path", F.array("id"))))
    sums = counted.groupBy("location_id", "month").agg(
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        *[sum_or_zero(c).alias(c) for c in ("charge", "collected", "labor_cost", "unpriced_hours")])
    return sums.join(hierarchy.select("location_id", "level"), "location_id", "left").select(
        "location_id", "month", "level", "claims", "charge", "collected", "labor_cost", "unpriced_hours",
        (F.col("collected") - F.col("labor_cost")).alias("margin"))
