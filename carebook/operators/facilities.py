"""Facility dimension: hierarchy walk and key checks.

The dimension has a fixed size (a few hundred locations), so it is broadcast
wherever a large table is checked against it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.session import ensure_checkpoint_dir


def facility_hierarchy(facilities: DataFrame) -> DataFrame:
    """Path from the top reached ancestor down to each location.

    Walks one level per iteration (a join with the parent lookup) until every
    walk has stopped at a root, a missing parent or a repeated id; the number
    of iterations is the hierarchy's depth.  Lineage is cut every iteration.
    """
    nodes = facilities.select("location_id", "level", "parent_location_id")
    parents = nodes.select(F.col("location_id").alias("_pid"), F.col("parent_location_id").alias("_pparent"))
    state = nodes.select(
        "location_id", "level", F.array("location_id").alias("path"),
        F.col("parent_location_id").alias("_next"), F.lit(False).alias("broken"), F.lit(False).alias("done"),
    )
    ensure_checkpoint_dir(facilities.sparkSession)
    while True:
        j = state.join(parents, state["_next"] == parents["_pid"], "left")
        active = ~F.col("done")
        at_root = F.col("_next").isNull()
        missing = F.col("_next").isNotNull() & F.col("_pid").isNull()
        cycle = F.col("_next").isNotNull() & F.array_contains("path", F.col("_next"))
        stop = active & (at_root | missing | cycle)
        step = active & ~(at_root | missing | cycle)
        state = j.select(
            "location_id", "level",
            F.when(step, F.concat(F.array(F.col("_next")), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(step, F.col("_pparent")).otherwise(F.col("_next")).alias("_next"),
            (F.col("broken") | (stop & (missing | cycle))).alias("broken"),
            (F.col("done") | stop).alias("done"),
        ).checkpoint(eager=True)
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
    return state.select(
        "location_id", "level", (F.size("path") - 1).cast("int").alias("depth"),
        F.col("path")[0].alias("root_id"), "path", "broken",
    )


def facility_key_check(facilities: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key checks of each referencing column plus the primary-key check.

    ``references`` maps a check label to a one-column DataFrame of values.
    """
    keys = facilities.select(F.col("location_id").alias("_key")).distinct().withColumn("_hit", F.lit(True))
    rows = None
    for label, df in references.items():
        c = df.columns[0]
        j = df.select(F.col(c).alias("v")).join(F.broadcast(keys), F.col("v") == F.col("_key"), "left")
        bad = F.col("v").isNotNull() & F.col("_hit").isNull()
        part = j.agg(
            F.count_if(bad).alias("violations"),
            F.count_distinct(F.when(bad, F.col("v"))).alias("distinct_values"),
            F.count_if(F.col("v").isNull()).alias("null_rows"),
        ).select(F.lit(label).alias("check"), "violations", "distinct_values", "null_rows")
        rows = part if rows is None else rows.unionByName(part)
    per_key = facilities.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    bad_key = F.col("location_id").isNull() | (F.col("_n") > 1)
    pk = per_key.agg(
        F.coalesce(F.sum(F.when(bad_key, F.col("_n"))), F.lit(0)).cast("long").alias("violations"),
        F.count_if(F.col("location_id").isNotNull() & (F.col("_n") > 1)).alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("location_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
    ).select(F.lit("facilities.location_id").alias("check"), "violations", "distinct_values", "null_rows")
    return rows.unionByName(pk)
