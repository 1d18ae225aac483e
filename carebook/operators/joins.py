"""Joins on the latest earlier row, and join helpers for keys that carry a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], salts: int, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with each key spread over ``salts`` sub-keys.

    Left rows get a salt from a hash of their whole content (deterministic, so
    a recomputed task places every row exactly where it did before); right rows
    are replicated once per salt.  The result equals ``left.join(right, keys, how)``
    for ``inner`` and ``left`` joins, while a hot key is processed by up to
    ``salts`` tasks instead of one.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep every right row once only for inner and left joins")
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)))
    spread_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_left.join(spread_right, [*keys, "_salt"], how).drop("_salt")


def latest_before(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
                  values: Sequence[str], newest: Sequence[str] = (), salts: int = 4) -> DataFrame:
    """Left rows with the ``values`` of the latest right row at or before their time (an as-of join).

    Among right rows of the same time, the one with the greatest ``newest`` columns counts.  Left rows
    without an earlier right row, or with a null key or time, get nulls; every left row stays once.

    Both sides are sorted together once per key, so no left row meets more than one right row.  Left
    rows of a key are spread over ``salts`` tasks, each of which gets a copy of the key's right rows:
    the right side should be the smaller one.
    """
    own = left.columns
    rows = left.select(
        *on, F.pmod(F.xxhash64(*own), F.lit(salts)).alias("_salt"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.struct(*own).alias("_left"))
    known = right.dropna(subset=[*on, right_time]).select(
        *on, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")).alias("_salt"),
        F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*values).alias("_found"), *[
            F.col(c).alias(f"_newest_{c}") for c in newest])
    until_now = Window.partitionBy(*on, "_salt").orderBy("_time", "_side", *[f"_newest_{c}" for c in newest]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.unionByName(known, allowMissingColumns=True).withColumn("_found", F.last("_found", ignorenulls=True).over(until_now))
    return found.where("_side = 1").select("_left.*", *[F.col(f"_found.{c}").alias(c) for c in values])
