"""The routes that claims take through billing, denial, appeal and payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import ntz_micros
from carebook.functions.ordering import exact_quantiles
from carebook.functions.text import strip_ws
from carebook.operators.cdc import DELETE, distinct_events

_DAY = 86_400_000_000


def claim_routes(events: DataFrame) -> DataFrame:
    """``path`` and ``days`` of every claim in the change feed.

    The path lists the claim's statuses in version order, upper-cased, each run of equal ones once; a delete
    reads ``DELETED`` and events without a status are passed over.  A claim without any has the empty path.
    """
    stops = distinct_events(events).select(
        "claim_id", "seq", "event_id", "changed_at",
        F.when(F.col("op") == DELETE, "DELETED").otherwise(F.nullif(F.upper(strip_ws("status")), F.lit(""))).alias("stop"))
    # ignoring nulls, the last value before a row is the claim's latest stop, however many events were passed over
    before = Window.partitionBy("claim_id").orderBy("seq", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    turns = stops.withColumn("turn", F.when(~F.col("stop").eqNullSafe(F.last("stop", ignorenulls=True).over(before)), F.col("stop")))
    step = F.when(F.col("turn").isNotNull(), F.struct("seq", "event_id", "turn"))
    return turns.groupBy("claim_id").agg(
        F.transform(F.sort_array(F.collect_list(step)), lambda s: s["turn"]).alias("path"),
        ((ntz_micros(F.max("changed_at")) - ntz_micros(F.min("changed_at"))) / _DAY).alias("days"))


def journey_paths(routes: DataFrame) -> DataFrame:
    """Claims, their share of all claims, and median and longest duration of every distinct path."""
    totals = routes.groupBy("path").agg(F.count("*").alias("claims"), F.max("days").alias("longest_days"))
    medians = exact_quantiles(routes, ["path"], "days", [0.5], ["median_days"]).drop("n")
    return totals.join(medians, "path", "left").select(
        "path", "claims", (F.col("claims") / routes.select(F.count("*")).scalar()).alias("share"), "median_days", "longest_days")
