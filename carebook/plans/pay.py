"""Pay jobs: what hours cost at each person's rate, late corrections, payroll and hourly staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carebook.operators import coverage, pay
from carebook.operators.facilities import facility_hierarchy
from carebook.plans.claims import TYPED
from carebook.plans.timecards import FACILITY_HIERARCHY_SQL, TIMECARD_CURRENT_SQL
from carebook.plans.workforce import FACILITY_BONUS_CTE, PROVIDERS_CTE, SHIFT_SPANS_CTE, TIMESHEET_HOURS_CTE, at_time_sql, full_name_sql
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.tables import read_table

PAYROLL_CLOSED = dt.datetime(2024, 6, 30)


def overtime_cost_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime and callback hours per facility and month, priced at each person's rate."""
    return pay.overtime_cost_by_facility(*(read_table(spark, data_dir, t) for t in ("case_log", "shifts", "pay_rates")))


def facility_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wages and bonuses per location and month against its clinical case hours."""
    tables = ("timecards", "pay_rates", "bonus_awards", "facility_bonuses", "case_log")
    return pay.facility_labor_cost(*(read_table(spark, data_dir, t) for t in tables))


def retro_pay_adjustments(spark: SparkSession, data_dir: str, closed_at: dt.datetime = PAYROLL_CLOSED) -> DataFrame:
    """Pay owed or to be recovered because entries arrived or changed after the payroll was closed."""
    return pay.retro_pay_adjustments(
        read_table(spark, data_dir, "timecards"), read_table(spark, data_dir, "pay_rates"), closed_at)


def write_payroll(register: DataFrame, path: str) -> None:
    """Write the register with one folder for each pay period.

    Only the periods found in ``register`` are replaced, so a single period can be run again.
    """
    (register.repartitionByRange("pay_period_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pay_period_start").parquet(path))


def payroll_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross pay per person and pay period with weekly overtime, written by period and read back."""
    register = pay.payroll_register(read_table(spark, data_dir, "timecards"), read_table(spark, data_dir, "pay_rates"))
    path = fresh_path(spark, "payroll_register")
    write_payroll(register, path)
    return spark.read.schema(register.schema).parquet(path).select(*register.columns)


def facility_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff on shift against cases in progress, per location and hour."""
    return coverage.facility_hourly_coverage(read_table(spark, data_dir, "shifts"), read_table(spark, data_dir, "case_log"))


def duty_rest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken duty periods per person, with those too long or begun with too little rest."""
    return coverage.duty_rest_audit(read_table(spark, data_dir, "shifts"))


def facility_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections against labour cost per month for every unit, campus and region."""
    path = fresh_path(spark, "facility_margin")
    typed = claims_typed(read_table(spark, data_dir, "claims"))
    hierarchy = facility_hierarchy(read_table(spark, data_dir, "facilities"))
    pay.facility_margin(typed, facility_labor_cost(spark, data_dir), hierarchy).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAFF_NAME = full_name_sql("staff_first_name", "staff_last_name")

#: One rate for each person and day it starts to apply.
RATES_CTE = f"""
  rates AS (
    SELECT full_name, effective_from, arg_max(hourly_rate, rate_id) AS hourly_rate
    FROM (SELECT *, {_STAFF_NAME} AS full_name FROM pay_rates WHERE hourly_rate IS NOT NULL)
    WHERE full_name IS NOT NULL AND effective_from IS NOT NULL GROUP BY ALL)"""

OVERTIME_COST_BY_FACILITY_SQL = f"""
WITH {PROVIDERS_CTE}, {SHIFT_SPANS_CTE}, {RATES_CTE},
  cp AS (
    SELECT case_id, provider_role, words[1] || ' ' || words[2] AS full_name, facility, dos, calculated_time AS hours,
           {at_time_sql('dos', 'start_time')} AS a, {at_time_sql('dos', 'end_time')} AS b
    FROM prov WHERE is_valid),
  labelled AS (
    SELECT case_id, provider_role, cp.full_name, facility, dos, any_value(hours) AS hours,
           bool_or(a >= shift_start AND b <= shift_end AND coalesce(upper(pay_code) <> 'BONUS', true)) AS callback,
           bool_or(a >= shift_start AND b <= shift_end) AS inside
    FROM cp JOIN spans s ON cp.full_name = s.full_name AND facility = location_id
    WHERE a IS NOT NULL AND b IS NOT NULL AND shift_start IS NOT NULL AND shift_end IS NOT NULL
    GROUP BY ALL),
  priced AS (
    SELECT l.*, hourly_rate, hours * hourly_rate AS cost
    FROM (SELECT * FROM labelled WHERE callback OR NOT inside) l
    ASOF LEFT JOIN rates r ON l.full_name = r.full_name AND l.dos >= r.effective_from)
SELECT facility, strftime(dos, '%Y-%m') AS month,
       count(*) FILTER (NOT callback) AS overtime_cases, coalesce(sum(hours) FILTER (NOT callback), 0) AS overtime_hours,
       coalesce(sum(cost) FILTER (NOT callback), 0) AS overtime_cost, count(*) FILTER (callback) AS callback_cases,
       coalesce(sum(hours) FILTER (callback), 0) AS callback_hours, coalesce(sum(cost) FILTER (callback), 0) AS callback_cost,
       coalesce(sum(hours) FILTER (hourly_rate IS NULL), 0) AS unpriced_hours
FROM priced GROUP BY ALL
"""

#: Current time entries that count as worked time, with the rate of the day worked.
ENTRIES_CTE = f"""
  entries AS (
    SELECT e.*, r.hourly_rate
    FROM (SELECT *, {_STAFF_NAME} AS full_name,
                 CASE WHEN upper(pay_code) = 'CALL' THEN schedule_hours ELSE hours_rounded END AS hours
          FROM ({TIMECARD_CURRENT_SQL})
          WHERE pay_period_start IS NOT NULL AND NOT coalesce(lower(pay_code) IN ('bonus', 'call back', 'expenses'), false)) e
    ASOF LEFT JOIN rates r ON e.full_name = r.full_name AND e.work_date >= r.effective_from)"""

FACILITY_LABOR_COST_SQL = f"""
WITH {TIMESHEET_HOURS_CTE}, {FACILITY_BONUS_CTE}, {RATES_CTE}, {ENTRIES_CTE},
  parts AS (
    SELECT location_id, strftime(pay_period_start, '%Y-%m') AS month, hours, hours * hourly_rate AS wages,
           CASE WHEN hourly_rate IS NULL THEN hours END AS unpriced, NULL AS flat, NULL AS own
    FROM entries WHERE location_id IS NOT NULL
    UNION ALL
    SELECT location_id, month, NULL, NULL, NULL, round_even(bonus * location_percentage / 100 * 100, 0) / 100, NULL
    FROM contribution LEFT JOIN bonus_awards USING (staff_first_name, staff_last_name)
    UNION ALL
    SELECT location_id, month, NULL, NULL, NULL, NULL, bonus_distributed FROM allocation),
  sums AS (
    SELECT location_id, month, coalesce(sum(hours), 0) AS hours, coalesce(sum(wages), 0) AS wages,
           coalesce(sum(unpriced), 0) AS unpriced_hours, coalesce(sum(flat), 0) AS flat_bonus,
           coalesce(sum(own), 0) AS facility_bonus
    FROM parts GROUP BY ALL),
  clinical AS (
    SELECT facility AS location_id, strftime(dos, '%Y-%m') AS month, sum(calculated_time) AS ch FROM case_log GROUP BY ALL)
SELECT sums.*, wages + flat_bonus + facility_bonus AS total_cost, coalesce(ch, 0) AS case_hours,
       CASE WHEN ch <> 0 THEN (wages + flat_bonus + facility_bonus) / ch END AS cost_per_case_hour
FROM sums LEFT JOIN clinical USING (location_id, month)
"""

_CLOSED = f"TIMESTAMP '{PAYROLL_CLOSED}'"

RETRO_PAY_ADJUSTMENTS_SQL = f"""
WITH {RATES_CTE},
  now AS ({TIMECARD_CURRENT_SQL}),
  paid AS ({TIMECARD_CURRENT_SQL.replace('FROM timecards)', f'FROM timecards WHERE loaded_at <= {_CLOSED})')}),
  states AS (
    SELECT *, true AS is_now FROM now WHERE loaded_at > {_CLOSED}
    UNION ALL
    SELECT *, false FROM paid WHERE entry_id IN (SELECT entry_id FROM now WHERE loaded_at > {_CLOSED})),
  priced AS (
    SELECT s.*, hours * hourly_rate AS pay
    FROM (SELECT *, {_STAFF_NAME} AS full_name,
                 CASE WHEN upper(pay_code) = 'CALL' THEN schedule_hours ELSE hours_rounded END AS hours
          FROM states
          WHERE pay_period_start <= CAST({_CLOSED} AS DATE) - 14
            AND NOT coalesce(lower(pay_code) IN ('bonus', 'call back', 'expenses'), false)) s
    ASOF LEFT JOIN rates r ON s.full_name = r.full_name AND s.work_date >= r.effective_from)
SELECT full_name, pay_period_start, count(DISTINCT entry_id) AS changed_entries,
       coalesce(sum(hours) FILTER (NOT is_now), 0) AS hours_paid, coalesce(sum(hours) FILTER (is_now), 0) AS hours_now,
       coalesce(sum(pay) FILTER (NOT is_now), 0) AS pay_paid, coalesce(sum(pay) FILTER (is_now), 0) AS pay_now,
       coalesce(sum(pay) FILTER (is_now), 0) - coalesce(sum(pay) FILTER (NOT is_now), 0) AS adjustment
FROM priced WHERE full_name IS NOT NULL GROUP BY ALL
"""

PAYROLL_REGISTER_SQL = f"""
WITH {RATES_CTE}, {ENTRIES_CTE},
  weeks AS (
    SELECT full_name, pay_period_start, work_date - CAST(dayofweek(work_date) AS INTEGER) AS week,
           coalesce(sum(hours), 0) AS hours, coalesce(sum(hours * hourly_rate), 0) AS wages,
           coalesce(sum(hours) FILTER (hourly_rate IS NOT NULL), 0) AS priced
    FROM entries WHERE full_name IS NOT NULL GROUP BY ALL),
  sums AS (
    SELECT full_name, pay_period_start, sum(hours) AS hours, sum(greatest(priced - 40, 0)) AS overtime_hours,
           sum(wages) AS wages, coalesce(sum(0.5 * wages / priced * (priced - 40)) FILTER (priced > 40), 0) AS overtime_premium,
           sum(hours - priced) AS unpriced_hours
    FROM weeks GROUP BY ALL)
SELECT *, wages + overtime_premium AS gross_pay FROM sums
"""

# counts people and cases minute by minute: all given times are whole minutes
FACILITY_HOURLY_COVERAGE_SQL = f"""
WITH {SHIFT_SPANS_CTE},
  cases AS (
    SELECT case_id, facility AS location_id, a, CASE WHEN b < a THEN b + INTERVAL 1 DAY ELSE b END AS b
    FROM (SELECT *, {at_time_sql('dos', 'start_time')} AS a, {at_time_sql('dos', 'end_time')} AS b FROM case_log)),
  minutes AS (
    SELECT location_id, full_name, NULL AS case_id,
           unnest(generate_series(shift_start, shift_end - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS moment
    FROM spans WHERE shift_start < shift_end AND location_id IS NOT NULL
    UNION ALL
    SELECT location_id, NULL, row_number() OVER (), unnest(generate_series(a, b - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE))
    FROM cases WHERE a < b AND location_id IS NOT NULL),
  present AS (
    SELECT location_id, moment, count(DISTINCT full_name) AS staff, count(case_id) AS cases FROM minutes GROUP BY ALL)
SELECT location_id, date_trunc('hour', moment) AS hour_start, max(staff) AS max_staff, max(cases) AS max_cases,
       greatest(max(cases - staff), 0) AS shortfall
FROM present GROUP BY ALL
"""

# a period starts where no other shift of the person covers or touches the moment before
DUTY_REST_AUDIT_SQL = f"""
WITH {SHIFT_SPANS_CTE},
  s AS (SELECT DISTINCT full_name, shift_start AS a, shift_end AS b FROM spans WHERE shift_start < shift_end AND full_name IS NOT NULL),
  starts AS (SELECT DISTINCT full_name, a FROM s WHERE NOT EXISTS (
    SELECT 1 FROM s o WHERE o.full_name = s.full_name AND o.a < s.a AND o.b >= s.a)),
  periods AS (
    SELECT p.full_name, p.start AS duty_start, max(shift_end) AS duty_end, count(*) AS shifts,
           coalesce(list_sort(list_distinct(list(location_id))), []) AS locations
    FROM (SELECT spans.*, (SELECT max(a) FROM starts WHERE starts.full_name = spans.full_name AND a <= shift_start) AS start
          FROM spans WHERE shift_start < shift_end AND full_name IS NOT NULL) p
    GROUP BY ALL)
SELECT *, duty_hours > 24 AS too_long, coalesce(rest_hours < 8, false) AS short_rest
FROM (SELECT *, (epoch(duty_end) - epoch(duty_start)) / 3600 AS duty_hours,
             (epoch(duty_start) - epoch(lag(duty_end) OVER (PARTITION BY full_name ORDER BY duty_start))) / 3600 AS rest_hours
      FROM periods)
"""

FACILITY_MARGIN_SQL = f"""
WITH RECURSIVE {TYPED}, labor AS ({FACILITY_LABOR_COST_SQL}), tree AS ({FACILITY_HIERARCHY_SQL}),
  parts AS (
    SELECT location_of_service_name AS id, strftime(date_of_service, '%Y-%m') AS month, 1 AS n, charge, total_payments_amount AS paid,
           NULL::DOUBLE AS cost, NULL::DOUBLE AS unpriced
    FROM typed WHERE date_of_service IS NOT NULL
    UNION ALL SELECT location_id, month, 0, NULL, NULL, total_cost, unpriced_hours FROM labor),
  counted AS (
    SELECT parts.*, unnest(coalesce(list_distinct(tree.path), [id])) AS location_id FROM parts LEFT JOIN tree ON tree.location_id = id)
SELECT c.location_id, month, any_value(f.level) AS level, sum(n) AS claims, coalesce(sum(charge), 0) AS charge,
       coalesce(sum(paid), 0) AS collected, coalesce(sum(cost), 0) AS labor_cost, coalesce(sum(unpriced), 0) AS unpriced_hours,
       coalesce(sum(paid), 0) - coalesce(sum(cost), 0) AS margin
FROM counted c LEFT JOIN facilities f USING (location_id) GROUP BY ALL
"""

ORACLE_SQL = {
    "overtime_cost_by_facility": OVERTIME_COST_BY_FACILITY_SQL,
    "facility_labor_cost": FACILITY_LABOR_COST_SQL,
    "retro_pay_adjustments": RETRO_PAY_ADJUSTMENTS_SQL,
    "payroll_register": PAYROLL_REGISTER_SQL,
    "facility_hourly_coverage": FACILITY_HOURLY_COVERAGE_SQL,
    "duty_rest_audit": DUTY_REST_AUDIT_SQL,
    "facility_margin": FACILITY_MARGIN_SQL,
}
