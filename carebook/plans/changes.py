"""Change-feed jobs: apply, merge, history, point-in-time state and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carebook.operators import cdc, journeys
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.tables import read_table

SNAPSHOT_OLD = dt.datetime(2024, 6, 30, 23, 59, 59)
SNAPSHOT_NEW = dt.datetime(2024, 12, 31, 23, 59, 59)
RETENTION_CUTOFF = dt.datetime(2024, 1, 1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_events")


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.base_state(claims_typed(read_table(spark, data_dir, "claims")))


def claim_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims after applying the whole change feed, written to a fresh location."""
    out = fresh_path(spark, "claim_cdc_apply")
    cdc.cdc_apply(_base(spark, data_dir), _events(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def claim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 merge of each claim's latest non-delete change, written to a fresh location."""
    merged = cdc.merge_upsert(
        _base(spark, data_dir), cdc.upsert_source(_events(spark, data_dir)), ["claim_id"], list(cdc.TRACKED)
    )
    out = fresh_path(spark, "claim_upsert")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 status history per claim."""
    return cdc.claim_status_history(_events(spark, data_dir))


def claim_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = SNAPSHOT_OLD) -> DataFrame:
    """Every claim's state at ``as_of``."""
    return cdc.claim_state_as_of(_events(spark, data_dir), as_of)


def claim_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows between the mid-year and year-end snapshots."""
    events = _events(spark, data_dir)
    return cdc.snapshot_diff(cdc.claim_state_as_of(events, SNAPSHOT_OLD), cdc.claim_state_as_of(events, SNAPSHOT_NEW))


def claim_history_retention(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RETENTION_CUTOFF,
                            dry_run: bool = False) -> DataFrame:
    """Versions superseded before the cutoff; unless a dry run, the retained
    feed is written to a fresh location."""
    removable, retained = cdc.history_retention(_events(spark, data_dir), cutoff)
    if not dry_run:
        retained.write.mode("overwrite").parquet(fresh_path(spark, "claim_events_retained"))
    return removable


def claim_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing version numbers per claim."""
    return cdc.sequence_gaps(_events(spark, data_dir))


def claim_event_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous time, next status and days between per change event."""
    return cdc.event_intervals(_events(spark, data_dir))


def claim_journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of claims from billing to payment; every claim's own route is written beside the report."""
    root = fresh_path(spark, "claim_journey_paths")
    journeys.claim_routes(_events(spark, data_dir)).write.parquet(f"{root}/routes")
    journeys.journey_paths(spark.read.parquet(f"{root}/routes")).write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WINNER_ORDER = ("seq DESC, event_id DESC, op DESC NULLS LAST, changed_at DESC NULLS LAST, status DESC NULLS LAST, "
                 "total_payments_amount DESC NULLS LAST, due_from_patient DESC NULLS LAST, "
                 "due_from_insurance DESC NULLS LAST, last_payment_date DESC NULLS LAST, "
                 "date_paid_in_full DESC NULLS LAST")


def _winners(where: str = "TRUE") -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {WINNER_ORDER}) AS rn "
            f"FROM claim_events WHERE {where}) WHERE rn = 1")


def _base_sql() -> str:
    from carebook.plans.claims import CLAIMS_TYPED_SQL

    return (f"SELECT claim_id, CAST(NULL AS VARCHAR) AS status, total_payments_amount, due_from_patient, "
            f"due_from_insurance, last_payment_date, date_paid_in_full FROM ({CLAIMS_TYPED_SQL})")


_TRACKED_SQL = ("status", "total_payments_amount", "due_from_patient", "due_from_insurance", "last_payment_date",
                "date_paid_in_full")

CLAIM_CDC_APPLY_SQL = f"""
WITH base AS ({_base_sql()}), w AS ({_winners()})
SELECT coalesce(w.claim_id, b.claim_id) AS claim_id,
       {", ".join(f"CASE WHEN w.claim_id IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}" for c in _TRACKED_SQL)},
       w.seq AS last_seq
FROM base b FULL OUTER JOIN w ON b.claim_id = w.claim_id
WHERE w.claim_id IS NULL OR w.op <> 'D'
"""

CLAIM_UPSERT_SQL = f"""
WITH base AS ({_base_sql()}), s AS ({_winners("op IN ('I', 'U')")})
SELECT coalesce(s.claim_id, b.claim_id) AS claim_id,
       {", ".join(f"CASE WHEN s.claim_id IS NOT NULL THEN s.{c} ELSE b.{c} END AS {c}" for c in _TRACKED_SQL)},
       CASE WHEN s.claim_id IS NOT NULL AND b.claim_id IS NOT NULL THEN 'updated'
            WHEN s.claim_id IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS origin
FROM base b FULL OUTER JOIN s ON b.claim_id = s.claim_id
"""

CLAIM_STATE_AS_OF_SQL = f"""
SELECT claim_id, seq, {", ".join(_TRACKED_SQL)}, changed_at
FROM ({_winners("changed_at <= TIMESTAMP '2024-06-30 23:59:59'")}) WHERE op <> 'D'
"""

CLAIM_SEQUENCE_GAPS_SQL = """
SELECT claim_id, seq + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq - 1 AS missing
FROM (SELECT claim_id, seq, lead(seq) OVER (PARTITION BY claim_id ORDER BY seq) AS nxt
      FROM (SELECT DISTINCT claim_id, seq FROM claim_events))
WHERE nxt - seq > 1
"""

_DEDUPED = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at,
    claim_id, seq, op, changed_at, status NULLS FIRST, total_payments_amount NULLS FIRST, due_from_patient NULLS FIRST,
    due_from_insurance NULLS FIRST, last_payment_date NULLS FIRST, date_paid_in_full NULLS FIRST) AS rn
    FROM claim_events) WHERE rn = 1)"""

CLAIM_EVENT_INTERVALS_SQL = f"""
SELECT event_id, claim_id, seq, changed_at, lag(changed_at) OVER w AS prev_changed_at,
       lead(status) OVER w AS next_status,
       CAST(datesub('day', lag(changed_at) OVER w, changed_at) AS INTEGER) AS days_since_prev
FROM {_DEDUPED}
WINDOW w AS (PARTITION BY claim_id ORDER BY seq, event_id)
"""

CLAIM_STATUS_HISTORY_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER w = 1 AS is_first, lag(op) OVER w AS prev_op, lag(status) OVER w AS prev_status
  FROM {_DEDUPED} WINDOW w AS (PARTITION BY claim_id ORDER BY seq, event_id)
), g AS (
  SELECT *, is_first OR (op <> 'D' AND (coalesce(prev_op = 'D', false) OR status IS DISTINCT FROM prev_status)) AS st
  FROM f
), h AS (
  SELECT *, first(CASE WHEN st OR op = 'D' THEN changed_at END IGNORE NULLS) OVER (
           PARTITION BY claim_id ORDER BY seq, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM g
)
SELECT claim_id, CAST(row_number() OVER (PARTITION BY claim_id ORDER BY seq, event_id) AS INTEGER) AS version,
       status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE st AND op <> 'D'
"""

CLAIM_JOURNEY_PATHS_SQL = f"""
WITH stops AS (
    SELECT claim_id, seq, event_id, CASE WHEN op = 'D' THEN 'DELETED' ELSE upper(trim(status)) END AS stop FROM {_DEDUPED}),
  turns AS (
    SELECT *, lag(stop) OVER (PARTITION BY claim_id ORDER BY seq, event_id) AS earlier FROM stops WHERE stop <> ''),
  paths AS (
    SELECT claim_id, list(stop ORDER BY seq, event_id) AS path FROM turns WHERE stop IS DISTINCT FROM earlier GROUP BY ALL),
  spans AS (SELECT claim_id, (epoch_us(max(changed_at)) - epoch_us(min(changed_at))) / 86400000000 AS days FROM {_DEDUPED} GROUP BY ALL)
SELECT coalesce(path, []) AS path, count(*) AS claims, count(*) / (SELECT count(*) FROM spans) AS share,
       median(days) AS median_days, max(days) AS longest_days
FROM spans LEFT JOIN paths USING (claim_id) GROUP BY ALL
"""

ORACLE_SQL = {
    "claim_journey_paths": CLAIM_JOURNEY_PATHS_SQL,
    "claim_cdc_apply": CLAIM_CDC_APPLY_SQL,
    "claim_upsert": CLAIM_UPSERT_SQL,
    "claim_state_as_of": CLAIM_STATE_AS_OF_SQL,
    "claim_sequence_gaps": CLAIM_SEQUENCE_GAPS_SQL,
    "claim_event_intervals": CLAIM_EVENT_INTERVALS_SQL,
    "claim_status_history": CLAIM_STATUS_HISTORY_SQL,
}

CLAIM_HISTORY_RETENTION_SQL = f"""
SELECT event_id, claim_id, seq, changed_at, superseded_at FROM (
  SELECT *, lead(changed_at) OVER (PARTITION BY claim_id ORDER BY seq, event_id) AS superseded_at FROM {_DEDUPED})
WHERE superseded_at <= TIMESTAMP '2024-01-01 00:00:00'
"""


def _state_sql(as_of: str) -> str:
    cond = "changed_at <= TIMESTAMP '" + as_of + "'"
    return f"SELECT claim_id, {', '.join(_TRACKED_SQL)} FROM ({_winners(cond)}) WHERE op <> 'D'"


CLAIM_SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({_state_sql('2024-06-30 23:59:59')}), n AS ({_state_sql('2024-12-31 23:59:59')})
SELECT coalesce(n.claim_id, o.claim_id) AS claim_id,
       CASE WHEN o.claim_id IS NULL THEN 'insert' WHEN n.claim_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       {", ".join(f"n.{c} AS {c}" for c in _TRACKED_SQL)}
FROM o FULL OUTER JOIN n ON o.claim_id = n.claim_id
WHERE o.claim_id IS NULL OR n.claim_id IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _TRACKED_SQL)}
"""

ORACLE_SQL["claim_history_retention"] = CLAIM_HISTORY_RETENTION_SQL
ORACLE_SQL["claim_snapshot_diff"] = CLAIM_SNAPSHOT_DIFF_SQL
