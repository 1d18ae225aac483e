"""Change-data capture on the claim change feed.

Parquet tables cannot be updated in place, so every change is a job from
DataFrames to a new DataFrame that the caller writes to a fresh location.
The latest change of a key is chosen by ``max(struct(seq, event_id, ...))``,
which aggregates map-side; only jobs that need a claim's neighbouring events sort its history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carebook.functions.dates import days_between_ts, ntz_lit

# Columns a change event carries for a claim, in output order.
TRACKED = (
    "status", "total_payments_amount", "due_from_patient", "due_from_insurance",
    "last_payment_date", "date_paid_in_full",
)
DELETE, INSERT, UPDATE = "D", "I", "U"


def _in_sequence() -> WindowSpec:
    """A claim's events in version order; a claim has few, so each history is sorted in one task."""
    return Window.partitionBy("claim_id").orderBy("seq", "event_id")


class DuplicateKeyError(ValueError):
    """A merge source holds more than one row for a key."""


def base_state(typed: DataFrame) -> DataFrame:
    """Claim state from the typed export: tracked columns with status null."""
    return typed.select(
        "claim_id", F.lit(None).cast("string").alias("status"), "total_payments_amount",
        "due_from_patient", "due_from_insurance", "last_payment_date", "date_paid_in_full",
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest received copy (redeliveries removed)."""
    cols = [c for c in events.columns if c != "event_id"]
    best = events.groupBy("event_id").agg(F.min(F.struct("received_at", *[c for c in cols if c != "received_at"])).alias("_e"))
    return best.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols]).select(*events.columns)


def winning_events(events: DataFrame, keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """The greatest (seq, event id) of every claim with its values, as one struct; also for streams."""
    return events.groupBy(*keys).agg(F.max(F.struct("seq", "event_id", "op", "changed_at", *TRACKED)).alias("_w"))


def latest_per_claim(events: DataFrame) -> DataFrame:
    """Winning event per claim: greatest seq, ties to the greatest event id.

    Columns: ``claim_id, seq, event_id, op, changed_at`` and the tracked ones.
    Repeats of one event id carry the same values, so they do not change the winner.
    """
    return winning_events(events).select("claim_id", "_w.*")


def cdc_apply(base: DataFrame, events: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes; the latest change per claim wins."""
    w = latest_per_claim(events)
    b, e = base.alias("b"), w.alias("e")
    j = b.join(e, F.col("b.claim_id") == F.col("e.claim_id"), "full")
    has_event = F.col("e.claim_id").isNotNull()
    out = j.filter(~has_event | (F.col("e.op") != DELETE)).select(
        F.coalesce(F.col("e.claim_id"), F.col("b.claim_id")).alias("claim_id"),
        *[F.when(has_event, F.col(f"e.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in TRACKED],
        F.col("e.seq").alias("last_seq"),
    )
    return out


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if ``keys`` repeat in ``df`` (one small job)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {[dup[0][k] for k in keys]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Type-1 merge: matched rows take every column from the source, unmatched
    source rows are inserted, other target rows stay; adds ``origin``.

    The source must have unique keys; a repeated key fails the job instead of
    picking a row.
    """
    assert_unique(source, keys)
    t = target.select(*keys, *columns).alias("t")
    s = source.select(*keys, *columns).alias("s")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    j = t.join(s, cond, "full")
    in_s = F.col(f"s.{keys[0]}").isNotNull()
    in_t = F.col(f"t.{keys[0]}").isNotNull()
    origin = F.when(in_s & in_t, "updated").when(in_s, "inserted").otherwise("unchanged")
    return j.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns],
        origin.alias("origin"),
    )


def upsert_source(events: DataFrame) -> DataFrame:
    """Latest non-delete change per claim, as a merge source."""
    w = latest_per_claim(events.filter(F.col("op").isin(INSERT, UPDATE)))
    return w.select("claim_id", *TRACKED)


def claim_state_as_of(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """State of every claim at ``as_of``: the winner among events up to then,
    unless it is a delete."""
    w = latest_per_claim(events.filter(F.col("changed_at") <= ntz_lit(as_of)))
    return w.filter(F.col("op") != DELETE).select("claim_id", "seq", *TRACKED, "changed_at")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "claim_id", columns: Sequence[str] = TRACKED) -> DataFrame:
    """Insert, update and delete rows turning ``old`` into ``new`` (nulls compare equal)."""
    o, n = old.select(key, *columns).alias("o"), new.select(key, *columns).alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    in_o, in_n = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = F.lit(False)
    for c in columns:
        changed = changed | _differs(F.col(f"o.{c}"), F.col(f"n.{c}"))
    kind = F.when(in_n & ~in_o, "insert").when(in_o & ~in_n, "delete").when(changed, "update")
    return j.select(
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key), kind.alias("change_type"),
        *[F.col(f"n.{c}").alias(c) for c in columns],
    ).filter(F.col("change_type").isNotNull())


def apply_diff(old: DataFrame, diff: DataFrame, key: str = "claim_id", columns: Sequence[str] = TRACKED) -> DataFrame:
    """Apply a :func:`snapshot_diff` to ``old``: drop deletes and updates, add inserts and updates."""
    kept = old.select(key, *columns).join(diff.select(key), key, "left_anti")
    added = diff.filter(F.col("change_type") != "delete").select(key, *columns)
    return kept.unionByName(added)


def claim_status_history(events: DataFrame) -> DataFrame:
    """Type-2 history of claim status with validity intervals and a current flag.

    A version starts at the first event and at every later non-delete event
    whose status differs (null-safe, case-sensitive) from the version's, or
    that follows a delete.  A version ends at the next version's start or at
    the first delete after it.  One shuffle on the claim serves all steps.
    """
    e = distinct_events(events).select("claim_id", "seq", "event_id", "op", "status", "changed_at")
    first = F.row_number().over(_in_sequence()) == 1
    after_delete = F.coalesce(F.lag("op").over(_in_sequence()) == DELETE, F.lit(False))
    starts = first | ((F.col("op") != DELETE) & (after_delete | ~F.col("status").eqNullSafe(F.lag("status").over(_in_sequence()))))
    boundaries = e.withColumn("_start", starts).filter(F.col("_start") | (F.col("op") == DELETE))
    versions = boundaries.withColumn("valid_to", F.lead("changed_at").over(_in_sequence())).filter(
        F.col("_start") & (F.col("op") != DELETE))
    return versions.select(
        "claim_id", F.row_number().over(_in_sequence()).alias("version"), "status", F.col("changed_at").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def history_retention(events: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Versions superseded at or before ``cutoff`` and the retained feed.

    Returns ``(removable, retained)``; an event is removable when the claim's
    next event exists and changed at or before the cutoff.
    """
    e = distinct_events(events)
    marked = e.withColumn("superseded_at", F.lead("changed_at").over(_in_sequence()))
    removable_flag = F.coalesce(F.col("superseded_at") <= ntz_lit(cutoff), F.lit(False))
    removable = marked.filter(removable_flag).select("event_id", "claim_id", "seq", "changed_at", "superseded_at")
    retained = marked.filter(~removable_flag).select(*events.columns)
    return removable, retained


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Missing version numbers between consecutive distinct seq values per claim."""
    # a repeated number is followed by itself, which is no gap
    seqs = events.select("claim_id", "seq").filter(F.col("seq").isNotNull())
    nxt = seqs.withColumn("next_seq", F.lead("seq").over(Window.partitionBy("claim_id").orderBy("seq")))
    gaps = nxt.filter(F.col("next_seq") - F.col("seq") > 1)
    return gaps.select(
        "claim_id", (F.col("seq") + 1).alias("gap_start"), (F.col("next_seq") - 1).alias("gap_end"),
        (F.col("next_seq") - F.col("seq") - 1).alias("missing"),
    )


def event_intervals(events: DataFrame) -> DataFrame:
    """Previous event time, next status and days between, per claim."""
    e = distinct_events(events).select("event_id", "claim_id", "seq", "changed_at", "status")
    nb = e.withColumns({"prev_changed_at": F.lag("changed_at").over(_in_sequence()), "next_status": F.lead("status").over(_in_sequence())})
    return nb.select(
        "event_id", "claim_id", "seq", "changed_at", "prev_changed_at", "next_status",
        days_between_ts(F.col("prev_changed_at"), F.col("changed_at")).alias("days_since_prev"),
    )
