"""Timecard jobs: reports, cleanup, validation layers and loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.functions.dates import month_key, ntz_lit
from carebook.functions.text import full_name
from carebook.operators import timecards as tc
from carebook.operators import workforce as wf
from carebook.operators.facilities import facility_hierarchy as _hierarchy
from carebook.plans.workforce import TIMESHEET_HOURS_CTE
from carebook.operators.facilities import facility_key_check as _key_check
from carebook.session import fresh_path, read_if_present
from carebook.sources import files
from carebook.sources.publish import write_checked
from carebook.sources.tables import SCHEMAS, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def timecard_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each time entry."""
    return tc.timecard_current(_t(spark, data_dir, "timecards"))


def pay_code_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time entries without the excluded pay codes (nulls kept)."""
    return tc.pay_code_exclusion(_t(spark, data_dir, "timecards"))


def pay_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each pay-code spelling."""
    return tc.pay_code_counts(_t(spark, data_dir, "timecards"))


def monthly_hours_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-month hours in one column per pay-code family."""
    return tc.monthly_hours_pivot(_t(spark, data_dir, "timecards"))


def staff_pay_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set and ordered list of pay codes per person-month."""
    return tc.staff_pay_code_list(_t(spark, data_dir, "timecards"))


def staff_pay_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay codes new, dropped and kept since each person's previous month, with hours per code."""
    return tc.staff_pay_code_changes(_t(spark, data_dir, "timecards"))


def duplicate_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry ids that were loaded more than once."""
    return tc.duplicate_entry_ids(_t(spark, data_dir, "timecards"))


def facility_hours_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours per location with running total and moving average."""
    return tc.facility_hours_moving_avg(_t(spark, data_dir, "timecards"))


def facility_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with subtotals up the facility hierarchy."""
    return tc.facility_hours_rollup(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "facilities"))


def staff_hours_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff ranked by hours within each location and month."""
    return tc.staff_hours_rank(wf.location_contribution(_t(spark, data_dir, "timecards")))


def staff_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awarded staff crossed with every month, with hours (0 when none)."""
    return tc.staff_month_grid(_t(spark, data_dir, "bonus_awards"), _t(spark, data_dir, "timecards"))


def bonus_award_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each flat award's name has timecard rows."""
    return tc.bonus_award_match(_t(spark, data_dir, "bonus_awards"), _t(spark, data_dir, "timecards"))


def staff_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense surrogate keys for distinct staff names."""
    return tc.staff_surrogate_keys(_t(spark, data_dir, "timecards"))


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location value in the large tables."""
    return tc.key_skew_profile({
        "timecards.location_id": _t(spark, data_dir, "timecards").select("location_id"),
        "shifts.location_id": _t(spark, data_dir, "shifts").select("location_id"),
        "case_log.facility": _t(spark, data_dir, "case_log").select("facility"),
        "claims.location_of_service_name": _t(spark, data_dir, "claims").select("location_of_service_name"),
    })


# Columns that must name a facility: check label, table and column.
_FK_REFERENCES = (("timecards.location_id", "timecards", "location_id"), ("shifts.location_id", "shifts", "location_id"),
                  ("case_log.facility", "case_log", "facility"), ("facility_bonuses.facility", "facility_bonuses", "facility"),
                  ("claims.location_of_service_name", "claims", "location_of_service_name"),
                  ("facilities.parent_location_id", "facilities", "parent_location_id"))


def facility_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary- and foreign-key checks of location codes."""
    return _key_check(
        _t(spark, data_dir, "facilities"),
        {label: _t(spark, data_dir, table).select(col) for label, table, col in _FK_REFERENCES},
    )


def facility_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk every location up to its region."""
    return _hierarchy(_t(spark, data_dir, "facilities"))


def timecard_code_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise pay codes and delete reversals, written to a fresh location."""
    out = fresh_path(spark, "timecard_code_cleanup")
    tc.timecard_code_cleanup(_t(spark, data_dir, "timecards")).write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["timecards"]).parquet(out)


def quarantine_split(spark: SparkSession, checked: DataFrame, root: str) -> dict[str, str]:
    """Write valid rows, invalid rows with reasons and per-reason counts under ``root``.

    One write puts both kinds of rows in folders of their own, so the input is computed once.
    """
    found = write_checked(checked, f"{root}/checked")
    reasons = spark.read.schema(checked.schema).parquet(f"{root}/checked").select(F.explode("reasons").alias("reason"))
    reasons.groupBy("reason").count().write.mode("overwrite").parquet(f"{root}/reason_counts")
    return found | {"reason_counts": f"{root}/reason_counts"}


def timecard_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every entry, route it to clean or quarantine output with reasons."""
    checked = tc.timecard_quarantine(_t(spark, data_dir, "timecards"), _t(spark, data_dir, "facilities"))
    paths = quarantine_split(spark, checked, fresh_path(spark, "timecard_quarantine"))
    kinds = [spark.read.schema(checked.schema).parquet(paths[kind]).select(
        "entry_id", "loaded_at", F.lit(valid).alias("is_valid"), "reasons") for kind, valid in (("clean", True), ("quarantine", False))]
    return kinds[0].unionByName(kinds[1])


def timecard_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze (raw), silver (current and valid), quarantine and gold (monthly per
    location) tables, each written under one run folder; gold is returned."""
    root = fresh_path(spark, "timecard_medallion")
    raw = _t(spark, data_dir, "timecards")
    raw.write.mode("overwrite").parquet(f"{root}/bronze")
    bronze = spark.read.schema(SCHEMAS["timecards"]).parquet(f"{root}/bronze")
    checked = tc.timecard_quarantine(tc.timecard_current(bronze), _t(spark, data_dir, "facilities"))
    paths = quarantine_split(spark, checked, f"{root}/silver_layer")
    silver = spark.read.schema(SCHEMAS["timecards"]).parquet(paths["clean"])
    call = F.when(F.upper("pay_code") == "CALL", F.col("schedule_hours"))
    gold = silver.groupBy("location_id", month_key("pay_period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(full_name("staff_first_name", "staff_last_name")).alias("staff"),
        F.sum("hours_rounded").alias("hours"),
        F.coalesce(F.sum(call), F.lit(0.0)).alias("call_hours"),
    )
    gold.write.mode("overwrite").parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


BACKFILL_LOADED_BEFORE = dt.datetime(2024, 7, 1)


def period_backfill(spark: SparkSession, timecards: DataFrame, table: str, path: str, month: str,
                    loaded_before: dt.datetime = BACKFILL_LOADED_BEFORE, create: bool = True) -> DataFrame:
    """Build the month-partitioned current table from early loads (if ``create``),
    then replace only ``month``'s slice with the current rows over all loads.

    A static ``INSERT OVERWRITE ... PARTITION`` replaces exactly that folder,
    and empties it when the replacement has no rows.
    """
    cols = tc.TIMECARD_COLUMNS
    if create:
        early = tc.timecard_current(timecards.filter(F.col("loaded_at") < ntz_lit(loaded_before)))
        early.withColumn("month", month_key("pay_period_start")).write.mode("overwrite").partitionBy("month").parquet(path)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS["timecards"].fields)
        spark.sql(f"CREATE TABLE {table} ({schema}, month string) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
        spark.catalog.recoverPartitions(table)
    view = f"backfill_{uuid.uuid4().hex[:10]}"
    replacement = tc.timecard_current(timecards).filter(month_key("pay_period_start") == month)
    replacement.select(*cols).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (month = '{month}') SELECT {', '.join(cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table).select(*cols)


def timecard_period_backfill(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Replace one month's slice of the current timecard table."""
    table = f"timecards_by_month_{uuid.uuid4().hex[:10]}"
    return period_backfill(spark, _t(spark, data_dir, "timecards"), table,
                           fresh_path(spark, "timecard_period_backfill"), month)


DEFAULT_MARK = dt.datetime(2024, 6, 30)


def incremental_load(spark: SparkSession, source: DataFrame, target: str, marks: str,
                     default_mark: dt.datetime = DEFAULT_MARK, column: str = "loaded_at",
                     evolution: str = "merge") -> tuple[DataFrame, dt.datetime]:
    """Add rows past the stored high-water mark to ``target`` and advance it.

    The mark is a one-row table at ``marks``; reading and writing it are the
    only driver-side steps.  The rows are one batch named by the mark they follow, so a load that
    broke off before the mark advanced replaces its batch when repeated, and loads nothing twice.
    An export that gains a column is added under the ``evolution`` policy (see
    :func:`files.append_evolving`).  Returns the new rows (as written) and the new mark.
    """
    stored = read_if_present(spark, marks, "mark timestamp_ntz")
    mark = (stored.agg(F.max("mark")).first()[0] if stored is not None else None) or default_mark
    appended = files.write_batch(source.filter(F.col(column) > ntz_lit(mark)), target, f"after-{mark:%Y%m%d-%H%M%S.%f}", evolution)
    new_mark = appended.agg(F.max(column)).first()[0] or mark
    spark.createDataFrame([(new_mark,)], "mark timestamp_ntz").write.mode("append").parquet(marks)
    return appended, new_mark


def timecard_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries exported after the stored mark, appended to the target."""
    root = fresh_path(spark, "timecard_incremental_load")
    rows, _ = incremental_load(spark, _t(spark, data_dir, "timecards"), f"{root}/target", f"{root}/marks")
    return rows.select(*tc.TIMECARD_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TIMECARD_CURRENT_SQL = """
SELECT entry_id, staff_first_name, staff_last_name, pay_period_start, work_date, location_id, pay_code,
       schedule_hours, hours_rounded, loaded_at, memo
FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC NULLS LAST,
            hours_rounded DESC NULLS LAST, schedule_hours DESC NULLS LAST, pay_code ASC NULLS FIRST,
            location_id ASC NULLS FIRST, staff_first_name ASC NULLS FIRST, staff_last_name ASC NULLS FIRST,
            pay_period_start ASC NULLS FIRST, work_date ASC NULLS FIRST, memo ASC NULLS FIRST) AS rn
  FROM timecards)
WHERE rn = 1
"""

PAY_CODE_EXCLUSION_SQL = """
SELECT * FROM timecards WHERE NOT coalesce(lower(pay_code) IN ('bonus', 'call back', 'expenses'), false)
"""

PAY_CODE_COUNTS_SQL = """
SELECT pay_code, upper(trim(pay_code)) AS normalized, count(*) AS rows,
       count(*) / (SELECT count(*) FROM timecards) AS share
FROM timecards GROUP BY pay_code
"""

DUPLICATE_ENTRY_IDS_SQL = """
SELECT entry_id, count(*) AS copies,
       count(DISTINCT row(entry_id, staff_first_name, staff_last_name, pay_period_start, work_date, location_id,
                          pay_code, schedule_hours, hours_rounded, loaded_at, memo)) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM timecards GROUP BY entry_id HAVING count(*) > 1
"""

MONTHLY_HOURS_PIVOT_SQL = """
WITH r AS (
  SELECT staff_first_name, staff_last_name, strftime(pay_period_start, '%Y-%m') AS month, hours_rounded,
         CASE upper(trim(pay_code)) WHEN 'REGULAR' THEN 'regular' WHEN 'CALL' THEN 'call'
              WHEN 'CALLBACK' THEN 'callback' WHEN 'CALL BACK' THEN 'callback' WHEN 'PTO' THEN 'pto'
              WHEN 'OVERTIME' THEN 'overtime' ELSE 'other' END AS fam
  FROM timecards
  WHERE staff_first_name IS NOT NULL AND staff_last_name IS NOT NULL AND pay_period_start IS NOT NULL
)
SELECT staff_first_name, staff_last_name, month,
  CASE WHEN count(*) FILTER (fam = 'regular') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'regular'), 0.0) END AS regular_hours,
  CASE WHEN count(*) FILTER (fam = 'call') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'call'), 0.0) END AS call_hours,
  CASE WHEN count(*) FILTER (fam = 'callback') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'callback'), 0.0) END AS callback_hours,
  CASE WHEN count(*) FILTER (fam = 'pto') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'pto'), 0.0) END AS pto_hours,
  CASE WHEN count(*) FILTER (fam = 'overtime') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'overtime'), 0.0) END AS overtime_hours,
  CASE WHEN count(*) FILTER (fam = 'other') > 0 THEN coalesce(sum(hours_rounded) FILTER (fam = 'other'), 0.0) END AS other_hours
FROM r GROUP BY ALL
"""

FACILITY_HOURS_MOVING_AVG_SQL = """
WITH m AS (
  SELECT location_id, strftime(pay_period_start, '%Y-%m') AS month, coalesce(sum(hours_rounded), 0.0) AS hours
  FROM timecards WHERE location_id IS NOT NULL AND pay_period_start IS NOT NULL GROUP BY ALL
)
SELECT location_id, month, hours,
       avg(hours) OVER (PARTITION BY location_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       sum(hours) OVER (PARTITION BY location_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_hours
FROM m
"""

FACILITY_HOURS_ROLLUP_SQL = """
WITH u AS (
  SELECT f.location_id, f.parent_location_id AS campus_id, c.parent_location_id AS region_id
  FROM facilities f LEFT JOIN facilities c ON c.location_id = f.parent_location_id
  WHERE f.level = 'unit'
), r AS (SELECT u.region_id, u.campus_id, u.location_id, t.hours_rounded FROM timecards t JOIN u USING (location_id))
SELECT region_id, campus_id, location_id,
       CASE grouping(region_id, campus_id, location_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
         AS grouping_level,
       count(*) AS entries, coalesce(sum(hours_rounded), 0.0) AS hours
FROM r GROUP BY ROLLUP (region_id, campus_id, location_id)
"""

STAFF_HOURS_RANK_SQL = """
WITH {cte}
SELECT location_id, month, staff_first_name, staff_last_name, location_hours,
       row_number() OVER w AS row_number, rank() OVER w AS hours_rank, dense_rank() OVER w AS dense_hours_rank
FROM contribution
WINDOW w AS (PARTITION BY location_id, month ORDER BY location_hours DESC, staff_last_name, staff_first_name)
"""

STAFF_MONTH_GRID_SQL = """
WITH staff AS (SELECT DISTINCT staff_first_name, staff_last_name FROM bonus_awards),
months AS (SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
h AS (
  SELECT staff_first_name, staff_last_name, strftime(pay_period_start, '%Y-%m') AS month,
         sum(CASE WHEN upper(pay_code) = 'CALL' THEN schedule_hours ELSE hours_rounded END) AS hours
  FROM timecards WHERE NOT coalesce(lower(pay_code) IN ('bonus', 'call back', 'expenses'), false)
  GROUP BY ALL
)
SELECT s.staff_first_name, s.staff_last_name, m.month, coalesce(h.hours, 0.0) AS hours
FROM staff s CROSS JOIN months m
LEFT JOIN h ON h.staff_first_name = s.staff_first_name AND h.staff_last_name = s.staff_last_name AND h.month = m.month
"""

BONUS_AWARD_MATCH_SQL = """
SELECT a.award_id, a.staff_first_name, a.staff_last_name, a.bonus, coalesce(n, 0) > 0 AS has_hours,
       coalesce(n, 0) AS timecard_rows
FROM bonus_awards a LEFT JOIN (
  SELECT staff_first_name, staff_last_name, count(*) AS n FROM timecards GROUP BY ALL
) t ON a.staff_first_name = t.staff_first_name AND a.staff_last_name = t.staff_last_name
"""

STAFF_SURROGATE_KEYS_SQL = r"""
WITH n AS (
  SELECT DISTINCT regexp_replace(staff_first_name, '^\s+|\s+$', '', 'g') AS staff_first_name,
                  regexp_replace(staff_last_name, '^\s+|\s+$', '', 'g') AS staff_last_name
  FROM timecards
)
SELECT row_number() OVER (ORDER BY staff_last_name, staff_first_name) AS staff_key, staff_first_name, staff_last_name
FROM n WHERE length(staff_first_name) > 0 AND length(staff_last_name) > 0
"""

KEY_SKEW_PROFILE_SQL = """
WITH v AS (
  SELECT 'timecards.location_id' AS source, location_id AS location FROM timecards
  UNION ALL SELECT 'shifts.location_id', location_id FROM shifts
  UNION ALL SELECT 'case_log.facility', facility FROM case_log
  UNION ALL SELECT 'claims.location_of_service_name', location_of_service_name FROM claims
), c AS (SELECT source, location, count(*) AS rows FROM v GROUP BY ALL)
SELECT source, location, rows, rows / sum(rows) OVER (PARTITION BY source) AS share,
       row_number() OVER (PARTITION BY source ORDER BY rows DESC, location ASC NULLS LAST) AS rank
FROM c
"""

ORACLE_SQL = {
    "timecard_current": TIMECARD_CURRENT_SQL,
    "pay_code_exclusion": PAY_CODE_EXCLUSION_SQL,
    "pay_code_counts": PAY_CODE_COUNTS_SQL,
    "duplicate_entry_ids": DUPLICATE_ENTRY_IDS_SQL,
    "monthly_hours_pivot": MONTHLY_HOURS_PIVOT_SQL,
    "facility_hours_moving_avg": FACILITY_HOURS_MOVING_AVG_SQL,
    "facility_hours_rollup": FACILITY_HOURS_ROLLUP_SQL,
    "staff_hours_rank": STAFF_HOURS_RANK_SQL.format(cte=TIMESHEET_HOURS_CTE),
    "staff_month_grid": STAFF_MONTH_GRID_SQL,
    "bonus_award_match": BONUS_AWARD_MATCH_SQL,
    "staff_surrogate_keys": STAFF_SURROGATE_KEYS_SQL,
    "key_skew_profile": KEY_SKEW_PROFILE_SQL,
}

STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

TIMECARD_QUARANTINE_SQL = f"""
WITH j AS (
  SELECT t.*, f.loc FROM timecards t LEFT JOIN (SELECT DISTINCT location_id AS loc FROM facilities) f
    ON t.location_id = f.loc
), r AS (
  SELECT entry_id, loaded_at, list_sort(list_filter([
    CASE WHEN staff_first_name IS NULL OR length({STRIP.format(c='staff_first_name')}) = 0
           OR staff_last_name IS NULL OR length({STRIP.format(c='staff_last_name')}) = 0 THEN 'missing_name' END,
    CASE WHEN pay_period_start IS NULL THEN 'missing_period' END,
    CASE WHEN loc IS NULL THEN 'unknown_location' END,
    CASE WHEN hours_rounded IS NULL THEN 'missing_hours' END,
    CASE WHEN hours_rounded < 0 THEN 'negative_hours' END,
    CASE WHEN work_date < pay_period_start OR work_date > pay_period_start + 13 THEN 'date_outside_period' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM j)
SELECT entry_id, loaded_at, len(reasons) = 0 AS is_valid, reasons FROM r
"""

TIMECARD_CODE_CLEANUP_SQL = """
SELECT entry_id, staff_first_name, staff_last_name, pay_period_start, work_date, location_id,
       coalesce(CASE upper(trim(pay_code)) WHEN 'CALL' THEN 'CALL' WHEN 'CALLBACK' THEN 'Callback'
                WHEN 'CALL BACK' THEN 'Callback' WHEN 'BONUS' THEN 'Bonus' WHEN 'EXPENSES' THEN 'Expenses'
                WHEN 'REGULAR' THEN 'Regular' WHEN 'PTO' THEN 'PTO' WHEN 'OVERTIME' THEN 'Overtime'
                WHEN 'TRAINING' THEN 'Training' END, pay_code) AS pay_code,
       schedule_hours, hours_rounded, loaded_at, memo
FROM timecards WHERE NOT coalesce(hours_rounded < 0, false)
"""

STAFF_PAY_CODE_LIST_SQL = """
SELECT staff_first_name, staff_last_name, strftime(pay_period_start, '%Y-%m') AS month,
       coalesce(list_sort(list_distinct(list(pay_code) FILTER (pay_code IS NOT NULL))), []) AS distinct_codes,
       coalesce(string_agg(pay_code, ', ' ORDER BY pay_code, work_date, entry_id) FILTER (pay_code IS NOT NULL), '')
         AS codes_text,
       count(*) AS entries
FROM timecards
WHERE staff_first_name IS NOT NULL AND staff_last_name IS NOT NULL AND pay_period_start IS NOT NULL
GROUP BY ALL
"""

ORACLE_SQL.update({
    "timecard_quarantine": TIMECARD_QUARANTINE_SQL,
    "timecard_code_cleanup": TIMECARD_CODE_CLEANUP_SQL,
    "staff_pay_code_list": STAFF_PAY_CODE_LIST_SQL,
})


def _staff_pay_code_changes_sql() -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in tc.CANONICAL_PAY_CODES.items())
    return f"""
WITH cur AS ({TIMECARD_CURRENT_SQL}), r AS (
  SELECT staff_first_name, staff_last_name, strftime(pay_period_start, '%Y-%m') AS month,
         CASE upper(trim(pay_code)) {whens} ELSE upper(trim(pay_code)) END AS code, hours_rounded
  FROM cur WHERE staff_first_name IS NOT NULL AND staff_last_name IS NOT NULL AND pay_period_start IS NOT NULL
), c AS (
  SELECT staff_first_name, staff_last_name, month, code, coalesce(sum(hours_rounded), 0.0) AS hours
  FROM r GROUP BY staff_first_name, staff_last_name, month, code
), m AS (
  SELECT staff_first_name, staff_last_name, month,
         coalesce(list_sort(list(code) FILTER (code IS NOT NULL)), []::VARCHAR[]) AS codes,
         coalesce(map_from_entries(list({{'k': code, 'v': hours}}) FILTER (code IS NOT NULL)),
                  MAP {{}}::MAP(VARCHAR, DOUBLE)) AS hours_by_code
  FROM c GROUP BY staff_first_name, staff_last_name, month
), p AS (
  SELECT *, lag(month) OVER w AS prev_month, coalesce(lag(codes) OVER w, []::VARCHAR[]) AS prev FROM m
  WINDOW w AS (PARTITION BY staff_first_name, staff_last_name ORDER BY month)
)
SELECT staff_first_name, staff_last_name, month, codes, prev_month,
       list_filter(codes, lambda x: NOT list_contains(prev, x)) AS new_codes,
       list_filter(prev, lambda x: NOT list_contains(codes, x)) AS dropped_codes,
       list_filter(codes, lambda x: list_contains(prev, x)) AS kept_codes,
       hours_by_code, hours_by_code['Callback'] AS watch_code_hours
FROM p
"""


ORACLE_SQL["staff_pay_code_changes"] = _staff_pay_code_changes_sql()


FACILITY_HIERARCHY_SQL = """
WITH RECURSIVE walk AS (
  SELECT location_id, level, [location_id] AS path, parent_location_id AS nxt, false AS broken, false AS done
  FROM facilities
  UNION ALL
  SELECT w.location_id, w.level,
         CASE WHEN w.nxt IS NOT NULL AND p.location_id IS NOT NULL AND NOT list_contains(w.path, w.nxt)
              THEN list_prepend(w.nxt, w.path) ELSE w.path END,
         CASE WHEN w.nxt IS NOT NULL AND p.location_id IS NOT NULL AND NOT list_contains(w.path, w.nxt)
              THEN p.parent_location_id ELSE w.nxt END,
         w.broken OR (w.nxt IS NOT NULL AND (p.location_id IS NULL OR list_contains(w.path, w.nxt))),
         NOT (w.nxt IS NOT NULL AND p.location_id IS NOT NULL AND NOT list_contains(w.path, w.nxt))
  FROM walk w LEFT JOIN facilities p ON w.nxt = p.location_id
  WHERE NOT w.done
)
SELECT location_id, level, CAST(len(path) - 1 AS INTEGER) AS depth, path[1] AS root_id, path, broken
FROM walk WHERE done
"""

ORACLE_SQL["facility_hierarchy"] = FACILITY_HIERARCHY_SQL


FACILITY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS "check",
       count(*) FILTER (r.v IS NOT NULL AND k.location_id IS NULL) AS violations,
       count(DISTINCT r.v) FILTER (r.v IS NOT NULL AND k.location_id IS NULL) AS distinct_values,
       count(*) FILTER (r.v IS NULL) AS null_rows
FROM (SELECT {col} AS v FROM {table}) r LEFT JOIN (SELECT DISTINCT location_id FROM facilities) k ON r.v = k.location_id"""
    for label, table, col in _FK_REFERENCES
) + """
UNION ALL
SELECT 'facilities.location_id' AS "check",
       coalesce(sum(n) FILTER (location_id IS NULL OR n > 1), 0) AS violations,
       count(*) FILTER (location_id IS NOT NULL AND n > 1) AS distinct_values,
       coalesce(sum(n) FILTER (location_id IS NULL), 0) AS null_rows
FROM (SELECT location_id, count(*) AS n FROM facilities GROUP BY location_id)
"""

ORACLE_SQL["facility_key_check"] = FACILITY_KEY_CHECK_SQL
