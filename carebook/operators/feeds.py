"""Daily arrivals of a feed against what is usual for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days back to the loads that a day is compared with; payroll loads follow a two-week cycle.
CYCLE = (14, 28, 42, 56)
ALERTS = ("missing", "short", "swollen")


def daily_arrivals(rows: DataFrame, feed: str, key: str, arrived_at: str) -> DataFrame:
    """One row for each day from the feed's first arrival to its last: rows ``arrived``, and how many are ``repeated``.

    A row is a repeat unless it is the first arrival of its key.
    """
    days = rows.select(F.col(key).alias("key"), F.to_date(arrived_at).alias("day"))
    per_key_day = days.groupBy("key", "day").agg(F.count("*").alias("arrived"))
    first = per_key_day.where("key is not null").groupBy("key").agg(F.min("day").alias("day"))
    counted = per_key_day.select("day", "arrived", F.lit(0).alias("new")).unionByName(
        first.select("day", F.lit(0).alias("arrived"), F.lit(1).alias("new"))).groupBy("day").agg(
        F.sum("arrived").alias("arrived"), F.sum("new").alias("new"))
    calendar = counted.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    arrived, new = (F.coalesce(c, F.lit(0)) for c in ("arrived", "new"))
    return calendar.join(counted, "day", "left").select(
        F.lit(feed).alias("feed"), "day", arrived.alias("arrived"), (arrived - new).alias("repeated"))


def judge_loads(arrivals: DataFrame) -> DataFrame:
    """Add ``usual``, the median of the same day in earlier cycles, and the ``status`` of each day's load.

    A feed has one row for every day, so the row ``n`` places back is the day ``n`` days earlier.
    """
    by_day = Window.partitionBy("feed").orderBy("day")
    earlier = F.sort_array(F.array_compact(F.array(*[F.lag("arrived", n).over(by_day) for n in CYCLE])))
    size = F.size("_earlier")
    low, high = F.get("_earlier", F.floor((size - 1) / 2).cast("int")), F.get("_earlier", F.floor(size / 2).cast("int"))
    status = (
        F.when(F.col("usual").isNull(), "new")
        .when((F.col("arrived") == 0) & (F.col("usual") > 0), "missing")
        .when(F.col("arrived") < F.col("usual") / 2, "short")
        .when(F.col("arrived") > F.col("usual") * 2, "swollen")
        .otherwise("ok"))
    return arrivals.withColumn("_earlier", earlier).withColumn("usual", F.when(size > 0, (low + high) / 2)).withColumn(
        "status", status).drop("_earlier")
