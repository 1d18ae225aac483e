"""Workforce jobs: hours, bonuses, shifts and cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.functions.dates import month_key
from carebook.functions.text import full_name
from carebook.operators import crosswalk
from carebook.operators import timecards as tc
from carebook.operators import workforce as wf
from carebook.session import fresh_path
from carebook.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def location_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per person, month and location with the location's share; the
    report is written as Parquet and returned as read back."""
    out = fresh_path(spark, "location_contribution")
    wf.location_contribution(_t(spark, data_dir, "timecards")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bonus_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat awards split by rounded location share, per month worked."""
    return wf.bonus_proportional(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "bonus_awards"))


def bonus_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility bonuses paid at their facility or split equally over other locations."""
    return wf.bonus_by_facility(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "facility_bonuses"))


def bonus_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility bonus awarded against the amount the allocation paid."""
    bonuses = _t(spark, data_dir, "facility_bonuses")
    alloc = wf.bonus_by_facility(_t(spark, data_dir, "timecards"), bonuses)
    return wf.bonus_reconciliation(bonuses, alloc)


def shift_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case-shift pair labelled Callback or Overtime."""
    return wf.shift_classification(_t(spark, data_dir, "case_log"), _t(spark, data_dir, "shifts"))


def shift_classification_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Callback/Overtime label per case and provider."""
    return wf.shift_classification_per_case(_t(spark, data_dir, "case_log"), _t(spark, data_dir, "shifts"))


def provider_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both provider columns unpivoted, with valid two-word names split."""
    rows = wf.provider_rows(_t(spark, data_dir, "case_log"))
    return rows.select("case_id", "provider_role", "raw_name", "trimmed", "is_valid", "first_name",
                       "last_name", "full_name")


def timecard_case_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time entries paired with the same person's cases at that location and day."""
    return wf.timecard_case_match(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "case_log"))


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-booked staff: overlapping pairs of one person's shifts."""
    return wf.overlapping_shifts(_t(spark, data_dir, "shifts"))


def first_last_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and second shift per person."""
    return wf.first_last_shift(_t(spark, data_dir, "shifts"))


def facility_case_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled against case hours per facility and month."""
    return tc.facility_case_vs_schedule(_t(spark, data_dir, "shifts"), _t(spark, data_dir, "case_log"))


def timecard_shift_hours_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked against scheduled hours per person, location and month."""
    return tc.timecard_shift_hours_compare(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "shifts"))


def staff_set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on timecards and on the schedule compared as sets."""
    return tc.staff_set_compare(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "shifts"))


def staff_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pay picture per person combining the workforce jobs.

    Each source contributes one measure keyed by (full_name, month); a single
    union and aggregation combines them.
    """
    timecards = _t(spark, data_dir, "timecards")
    cases, shifts = _t(spark, data_dir, "case_log"), _t(spark, data_dir, "shifts")
    zero = F.lit(0.0)

    def measure(df: DataFrame, name_col, month_col, value_col, slot: str) -> DataFrame:
        vals = {m: zero for m in ("hours", "proportional_bonus", "facility_bonus", "callback_hours", "overtime_hours")}
        vals[slot] = F.coalesce(value_col, zero)
        return df.select(name_col.alias("full_name"), month_col.alias("month"), *[v.alias(k) for k, v in vals.items()])

    contrib = wf.location_contribution(timecards)
    prop = wf.bonus_proportional(timecards, _t(spark, data_dir, "bonus_awards"))
    fac = wf.bonus_by_facility(timecards, _t(spark, data_dir, "facility_bonuses"))
    per_case = wf.shift_classification_per_case(cases, shifts)
    parts = [
        measure(contrib, full_name("staff_first_name", "staff_last_name"), F.col("month"), F.col("location_hours"), "hours"),
        measure(prop, full_name("staff_first_name", "staff_last_name"), F.col("month"), F.col("bonus_distributed"),
                "proportional_bonus"),
        measure(fac, F.col("full_name"), F.col("month"), F.col("bonus_distributed"), "facility_bonus"),
        measure(per_case.filter(F.col("work_type") == "Callback"), F.col("full_name"), month_key("service_date"),
                F.col("worked_hours"), "callback_hours"),
        measure(per_case.filter(F.col("work_type") == "Overtime"), F.col("full_name"), month_key("service_date"),
                F.col("worked_hours"), "overtime_hours"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = union.filter(F.col("full_name").isNotNull() & F.col("month").isNotNull())
    return union.groupBy("full_name", "month").agg(
        *[F.sum(c).alias(c) for c in ("hours", "proportional_bonus", "facility_bonus", "callback_hours", "overtime_hours")]
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states what its job returns, over views named after the tables.

TIMESHEET_HOURS_CTE = """
  hours_src AS (
    SELECT staff_first_name, staff_last_name, strftime(pay_period_start, '%Y-%m') AS month, location_id,
           CASE WHEN upper(pay_code) = 'CALL' THEN schedule_hours ELSE hours_rounded END AS h
    FROM timecards
    WHERE NOT coalesce(lower(pay_code) IN ('bonus', 'call back', 'expenses'), false)
  ),
  contribution AS (
    SELECT *, CASE WHEN total_hours <> 0
                   THEN round_even(location_hours / total_hours * 100 * 100, 0) / 100 END AS location_percentage
    FROM (
      SELECT *, sum(location_hours) OVER (PARTITION BY staff_first_name, staff_last_name, month) AS total_hours
      FROM (
        SELECT staff_first_name, staff_last_name, month, location_id, coalesce(sum(h), 0.0) AS location_hours
        FROM hours_src
        WHERE staff_first_name IS NOT NULL AND staff_last_name IS NOT NULL AND month IS NOT NULL
          AND location_id IS NOT NULL
        GROUP BY ALL
      )
    )
  )"""

LOCATION_CONTRIBUTION_SQL = f"""
WITH {TIMESHEET_HOURS_CTE}
SELECT staff_first_name, staff_last_name, month, location_id, location_hours, total_hours, location_percentage
FROM contribution
"""

BONUS_PROPORTIONAL_SQL = f"""
WITH {TIMESHEET_HOURS_CTE}
SELECT c.staff_first_name, c.staff_last_name, c.month, c.location_id, c.location_hours, c.total_hours,
       c.location_percentage, b.award_id, b.bonus,
       round_even(b.bonus * c.location_percentage / 100 * 100, 0) / 100 AS bonus_distributed
FROM contribution c
LEFT JOIN bonus_awards b
  ON c.staff_first_name = b.staff_first_name AND c.staff_last_name = b.staff_last_name
"""

FACILITY_BONUS_CTE = r"""
  fhours AS (
    SELECT full_name, month, location_id, coalesce(sum(h), 0.0) AS location_hours
    FROM (
      SELECT regexp_replace(staff_first_name, '^\s+|\s+$', '', 'g') || ' ' ||
             regexp_replace(staff_last_name, '^\s+|\s+$', '', 'g') AS full_name,
             strftime(pay_period_start, '%Y-%m') AS month, location_id,
             CASE WHEN upper(pay_code) = 'CALL' THEN schedule_hours ELSE hours_rounded END AS h
      FROM timecards
    )
    WHERE full_name IS NOT NULL AND month IS NOT NULL AND location_id IS NOT NULL
    GROUP BY ALL
  ),
  b AS (
    SELECT award_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS full_name, facility, bonus_type,
           strftime(effective_date, '%Y-%m') AS month, total_amount
    FROM facility_bonuses
  ),
  exact AS (
    SELECT b.award_id, b.full_name, b.month, h.location_id, b.facility, b.bonus_type, h.location_hours,
           b.total_amount, CASE WHEN b.bonus_type IS NOT NULL THEN b.total_amount END AS bonus_distributed,
           'Exact Facility Match' AS allocation_method
    FROM b JOIN fhours h ON b.full_name = h.full_name AND b.month = h.month AND b.facility = h.location_id
    WHERE b.facility IS NOT NULL
  ),
  eq AS (
    SELECT b.award_id, b.full_name, b.month, h.location_id, b.facility, b.bonus_type, h.location_hours,
           b.total_amount
    FROM b JOIN fhours h ON b.full_name = h.full_name AND b.month = h.month
    WHERE b.facility IS NULL
      AND NOT EXISTS (SELECT 1 FROM exact x WHERE x.full_name = b.full_name AND x.month = b.month
                      AND x.location_id = h.location_id)
  ),
  allocation AS (
    SELECT * FROM exact
    UNION ALL
    SELECT award_id, full_name, month, location_id, facility, bonus_type, location_hours, total_amount,
           CASE WHEN bonus_type IS NOT NULL THEN round_even(total_amount /
                count(*) OVER (PARTITION BY full_name, month, bonus_type) * 100, 0) / 100 END,
           'Equal Distribution (Facility=null)'
    FROM eq
  )"""

BONUS_BY_FACILITY_SQL = f"""
WITH {FACILITY_BONUS_CTE}
SELECT award_id, full_name, month, location_id, facility, bonus_type, location_hours, total_amount,
       bonus_distributed, allocation_method
FROM allocation
"""

BONUS_RECONCILIATION_SQL = f"""
WITH {FACILITY_BONUS_CTE},
  paid AS (SELECT award_id, count(*) AS n, sum(bonus_distributed) AS p FROM allocation GROUP BY award_id)
SELECT f.award_id, f.name, f.facility, f.bonus_type, f.total_amount,
       coalesce(p.p, 0.0) AS paid_amount, coalesce(p.n, 0) AS allocated_rows,
       f.total_amount - coalesce(p.p, 0.0) AS difference,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'unpaid'
            WHEN f.total_amount IS NULL THEN 'short'
            WHEN abs(f.total_amount - coalesce(p.p, 0.0)) <= 0.01 * p.n THEN 'paid'
            WHEN f.total_amount - coalesce(p.p, 0.0) > 0 THEN 'short'
            ELSE 'over' END AS status
FROM facility_bonuses f LEFT JOIN paid p USING (award_id)
"""

STAFF_SET_COMPARE_SQL = r"""
WITH a AS (
  SELECT full_name, count(*) AS timecard_rows FROM (
    SELECT regexp_replace(staff_first_name, '^\s+|\s+$', '', 'g') || ' ' ||
           regexp_replace(staff_last_name, '^\s+|\s+$', '', 'g') AS full_name FROM timecards)
  WHERE full_name IS NOT NULL GROUP BY ALL
), s AS (
  SELECT full_name, count(*) AS shift_rows FROM (
    SELECT regexp_replace(staff_first_name, '^\s+|\s+$', '', 'g') || ' ' ||
           regexp_replace(staff_last_name, '^\s+|\s+$', '', 'g') AS full_name FROM shifts)
  WHERE full_name IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.full_name, s.full_name) AS full_name, a.full_name IS NOT NULL AS in_timecards,
       s.full_name IS NOT NULL AS in_shifts,
       CASE WHEN a.full_name IS NOT NULL AND s.full_name IS NOT NULL THEN 'both'
            WHEN a.full_name IS NOT NULL THEN 'timecards_only' ELSE 'shifts_only' END AS set_class,
       coalesce(a.timecard_rows, 0) AS timecard_rows, coalesce(s.shift_rows, 0) AS shift_rows
FROM a FULL OUTER JOIN s ON a.full_name = s.full_name
"""

FACILITY_CASE_VS_SCHEDULE_SQL = """
WITH s AS (
  SELECT location_id, strftime(start_date, '%Y-%m') AS month, coalesce(sum(schedule_hours), 0.0) AS sh
  FROM shifts WHERE location_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
), c AS (
  SELECT facility AS location_id, strftime(dos, '%Y-%m') AS month, coalesce(sum(calculated_time), 0.0) AS ch,
         count(*) AS n
  FROM case_log WHERE facility IS NOT NULL AND dos IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.location_id, c.location_id) AS location_id, coalesce(s.month, c.month) AS month,
       coalesce(s.sh, 0.0) AS scheduled_hours, coalesce(c.ch, 0.0) AS case_hours, coalesce(c.n, 0) AS cases,
       CASE WHEN coalesce(s.sh, 0.0) <> 0 THEN coalesce(c.ch, 0.0) / s.sh END AS utilization
FROM s FULL OUTER JOIN c ON s.location_id = c.location_id AND s.month = c.month
"""

ORACLE_SQL = {
    "location_contribution": LOCATION_CONTRIBUTION_SQL,
    "bonus_proportional": BONUS_PROPORTIONAL_SQL,
    "bonus_by_facility": BONUS_BY_FACILITY_SQL,
    "bonus_reconciliation": BONUS_RECONCILIATION_SQL,
    "staff_set_compare": STAFF_SET_COMPARE_SQL,
    "facility_case_vs_schedule": FACILITY_CASE_VS_SCHEDULE_SQL,
}


def case_note_phone_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers written in case notes."""
    from carebook.operators.caselog import case_note_phones

    return case_note_phones(_t(spark, data_dir, "case_log"))


def case_log_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case log with personal data masked, written for sharing and checked for leaks."""
    from carebook.operators.caselog import PHONE_ASCII, mask_case_log

    out = fresh_path(spark, "case_log_masked")
    mask_case_log(_t(spark, data_dir, "case_log")).write.mode("overwrite").parquet(out)
    shared = spark.read.parquet(out)
    if shared.filter(F.col("notes_masked").rlike(PHONE_ASCII)).limit(1).count():
        raise RuntimeError("unmasked phone number in the shared case log")
    return shared


def at_time_sql(d: str, t: str) -> str:
    """DuckDB: date plus an HH:MM / H:MM time, null when the time is not a clock time."""
    ok = f"regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{2}}')"
    h = f"CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"CAST(split_part({t}, ':', 2) AS INTEGER)"
    return (f"CASE WHEN {ok} AND {h} <= 23 AND {m} <= 59 "
            f"THEN CAST({d} AS TIMESTAMP) + to_minutes(CAST({h} * 60 + {m} AS BIGINT)) END")


_FULL = r"regexp_replace({a}, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace({b}, '^\s+|\s+$', '', 'g')"


def full_name_sql(first: str, last: str) -> str:
    """DuckDB: first and last name without outer white space."""
    return _FULL.format(a=first, b=last)


SHIFT_SPANS_CTE = f"""
  spans AS (
    SELECT shift_id, {_FULL.format(a='staff_first_name', b='staff_last_name')} AS full_name, location_id, task_name,
           start_date, start_time, end_date, end_time, schedule_hours, pay_code,
           {at_time_sql('start_date', 'start_time')} AS shift_start, {at_time_sql('end_date', 'end_time')} AS shift_end
    FROM shifts)"""

PROVIDERS_CTE = r"""
  prov_raw AS (
    SELECT case_id, 'provider' AS provider_role, provider AS raw_name, dos, facility, patient, start_time, end_time,
           calculated_time FROM case_log WHERE provider IS NOT NULL
    UNION ALL
    SELECT case_id, 'provider_2', provider_2, dos, facility, patient, start_time, end_time, calculated_time
    FROM case_log WHERE provider_2 IS NOT NULL),
  prov AS (
    SELECT *, length(trimmed) > 0 AND len(string_split_regex(trimmed, '\s+')) = 2 AS is_valid,
           string_split_regex(trimmed, '\s+') AS words
    FROM (SELECT *, regexp_replace(raw_name, '^\s+|\s+$', '', 'g') AS trimmed FROM prov_raw))"""

PROVIDER_NAME_SPLIT_SQL = f"""
WITH {PROVIDERS_CTE}
SELECT case_id, provider_role, raw_name, trimmed, is_valid,
       CASE WHEN is_valid THEN words[1] END AS first_name, CASE WHEN is_valid THEN words[2] END AS last_name,
       CASE WHEN is_valid THEN words[1] || ' ' || words[2] END AS full_name
FROM prov
"""

SHIFT_CLASSIFICATION_SQL = f"""
WITH {PROVIDERS_CTE}, {SHIFT_SPANS_CTE},
  cp AS (
    SELECT case_id, provider_role, words[1] || ' ' || words[2] AS full_name, facility, dos, patient,
           {at_time_sql('dos', 'start_time')} AS actual_start, {at_time_sql('dos', 'end_time')} AS actual_end,
           calculated_time AS worked_hours
    FROM prov WHERE is_valid),
  pairs AS (
    SELECT cp.*, s.*,
      CASE WHEN actual_start IS NULL OR actual_end IS NULL OR shift_start IS NULL OR shift_end IS NULL THEN NULL
           WHEN actual_start >= shift_start AND actual_end <= shift_end
                AND coalesce(upper(s.pay_code) <> 'BONUS', true) THEN 'Callback'
           WHEN actual_start < shift_start OR actual_end > shift_end THEN 'Overtime' END AS work_type
    FROM cp JOIN spans s ON cp.full_name = s.full_name AND cp.facility = s.location_id)
SELECT case_id, provider_role, shift_id, full_name, facility, dos AS service_date, patient, actual_start, actual_end,
       worked_hours, task_name, start_date, start_time, end_date, end_time, schedule_hours, pay_code, work_type
FROM pairs WHERE work_type IS NOT NULL
"""

OVERLAPPING_SHIFTS_SQL = f"""
WITH {SHIFT_SPANS_CTE}, s AS (SELECT * FROM spans WHERE shift_start IS NOT NULL AND shift_end IS NOT NULL)
SELECT a.full_name, a.shift_id AS shift_id_a, b.shift_id AS shift_id_b, a.location_id = b.location_id AS same_location,
       CAST((epoch(least(a.shift_end, b.shift_end)) - epoch(greatest(a.shift_start, b.shift_start))) / 60 AS BIGINT)
         AS overlap_minutes
FROM s a JOIN s b ON a.full_name = b.full_name AND a.shift_id < b.shift_id
  AND a.shift_start < b.shift_end AND b.shift_start < a.shift_end
"""

FIRST_LAST_SHIFT_SQL = f"""
WITH {SHIFT_SPANS_CTE}, s AS (
  SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY shift_start, shift_id) AS rn,
         row_number() OVER (PARTITION BY full_name ORDER BY shift_start DESC, shift_id DESC) AS rd,
         count(*) OVER (PARTITION BY full_name) AS n
  FROM spans WHERE shift_start IS NOT NULL)
SELECT full_name, max(n) AS shifts, max(shift_id) FILTER (rn = 1) AS first_shift_id,
       max(shift_start) FILTER (rn = 1) AS first_start, max(shift_id) FILTER (rd = 1) AS last_shift_id,
       max(shift_start) FILTER (rd = 1) AS last_start, max(task_name) FILTER (rn = 2) AS second_task_name
FROM s GROUP BY full_name
"""

TIMECARD_SHIFT_HOURS_COMPARE_SQL = f"""
WITH w AS (
  SELECT full_name, location_id, month, coalesce(sum(hours_rounded), 0.0) AS worked_hours FROM (
    SELECT {_FULL.format(a='staff_first_name', b='staff_last_name')} AS full_name, location_id,
           strftime(pay_period_start, '%Y-%m') AS month, hours_rounded FROM timecards)
  WHERE full_name IS NOT NULL AND location_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), s AS (
  SELECT full_name, location_id, month, coalesce(sum(schedule_hours), 0.0) AS scheduled_hours FROM (
    SELECT {_FULL.format(a='staff_first_name', b='staff_last_name')} AS full_name, location_id,
           strftime(start_date, '%Y-%m') AS month, schedule_hours FROM shifts)
  WHERE full_name IS NOT NULL AND location_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT coalesce(w.full_name, s.full_name) AS full_name, coalesce(w.location_id, s.location_id) AS location_id,
       coalesce(w.month, s.month) AS month, worked_hours, scheduled_hours, worked_hours - scheduled_hours AS difference
FROM w FULL OUTER JOIN s ON w.full_name = s.full_name AND w.location_id = s.location_id AND w.month = s.month
"""

ORACLE_SQL.update({
    "provider_name_split": PROVIDER_NAME_SPLIT_SQL,
    "shift_classification": SHIFT_CLASSIFICATION_SQL,
    "overlapping_shifts": OVERLAPPING_SHIFTS_SQL,
    "first_last_shift": FIRST_LAST_SHIFT_SQL,
    "timecard_shift_hours_compare": TIMECARD_SHIFT_HOURS_COMPARE_SQL,
})


def facility_callback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callback and overtime case counts and hours per facility and month of service.

    Built on the per-case labels, so each case and provider counts once.
    """
    per_case = wf.shift_classification_per_case(_t(spark, data_dir, "case_log"), _t(spark, data_dir, "shifts"))
    cb = F.col("work_type") == "Callback"
    ot = F.col("work_type") == "Overtime"
    return per_case.groupBy("facility", month_key("service_date").alias("month")).agg(
        F.count_if(cb).alias("callback_cases"),
        F.coalesce(F.sum(F.when(cb, F.col("worked_hours"))), F.lit(0.0)).alias("callback_hours"),
        F.count_if(ot).alias("overtime_cases"),
        F.coalesce(F.sum(F.when(ot, F.col("worked_hours"))), F.lit(0.0)).alias("overtime_hours"),
    )


def staff_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a staff name in six sources with one key per person, written and read back."""
    both = F.concat("staff_first_name", F.lit(" "), "staff_last_name").alias("stored_name")
    names = {table: _t(spark, data_dir, table).select(both) for table in ("timecards", "shifts", "bonus_awards", "pay_rates")}
    names["facility_bonuses"] = _t(spark, data_dir, "facility_bonuses").select(F.col("name").alias("stored_name"))
    names["case_log"] = _t(spark, data_dir, "case_log").select(F.explode(F.array("provider", "provider_2")).alias("stored_name"))
    out = fresh_path(spark, "staff_name_crosswalk")
    crosswalk.staff_name_crosswalk(names).write.parquet(out)
    return spark.read.parquet(out)


STAFF_NAME_CROSSWALK_SQL = r"""
WITH names AS (
  SELECT 'timecards' AS source, staff_first_name || ' ' || staff_last_name AS stored_name FROM timecards
  UNION ALL SELECT 'shifts', staff_first_name || ' ' || staff_last_name FROM shifts
  UNION ALL SELECT 'bonus_awards', staff_first_name || ' ' || staff_last_name FROM bonus_awards
  UNION ALL SELECT 'pay_rates', staff_first_name || ' ' || staff_last_name FROM pay_rates
  UNION ALL SELECT 'facility_bonuses', name FROM facility_bonuses
  UNION ALL SELECT 'case_log', provider FROM case_log
  UNION ALL SELECT 'case_log', provider_2 FROM case_log),
spellings AS (
  SELECT source, stored_name, count(*) AS uses, string_split_regex(trim(lower(stored_name), E' \t\n\r'), '\s+') AS words
  FROM names WHERE length(trim(stored_name, E' \t\n\r')) > 0 GROUP BY source, stored_name),
keyed AS (
  SELECT *, array_to_string(list_filter(words, lambda w, i: i = 1 OR i = len(words) OR NOT regexp_full_match(w, '\p{L}\.?')), ' ')
           AS person_key
  FROM spellings)
SELECT source, stored_name, person_key, uses,
       CASE WHEN bool_or(source = 'timecards') OVER (PARTITION BY stored_name) THEN 'exact'
            WHEN bool_or(source = 'timecards') OVER (PARTITION BY person_key) THEN 'variant' ELSE 'none' END AS timecard_match
FROM keyed
"""

ORACLE_SQL["staff_name_crosswalk"] = STAFF_NAME_CROSSWALK_SQL
