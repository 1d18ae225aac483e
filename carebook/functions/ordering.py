"""Order statistics that stay distributed when one group holds most rows.

A window partitioned by a hot key, or an unpartitioned window, sorts all of its
rows in one task.  Instead these helpers range-partition the rows on the full
ordering, number rows inside each partition, and add per-partition offsets (a
table with one row per partition, so its broadcast has a proven bound).  The
result is each row's 0-based position in the global order; group-relative
ranks, dense codes, ntiles and exact quantiles follow from it with equi-joins
on unique positions or on small per-group statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.session import ensure_checkpoint_dir

POS = "_pos"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ordered_index(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based position of every row in the total ``order``.

    Rows that tie on ``order`` get distinct positions in an arbitrary order.
    The range-partitioned rows are checkpointed so that the offsets and the
    numbering come from the same materialised partitioning, also when an
    executor is lost and tasks rerun.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_off") + local).alias(POS)
    )


def group_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``_rank0`` (0-based position within the group) and ``_group_n``.

    Equivalent to ``row_number() - 1`` and ``count(*)`` over
    ``Window.partitionBy(groups).orderBy(order)`` without sorting a group in
    one task.
    """
    idx = ordered_index(df, [*groups, *order])
    if not groups:
        total = idx.select(F.count(F.lit(1))).scalar()
        return idx.select(*[F.col(c) for c in df.columns], F.col(POS).alias("_rank0"), total.alias("_group_n"))
    stats = idx.groupBy(*groups).agg(F.min(POS).alias("_start"), F.count(F.lit(1)).alias("_group_n"))
    s = stats.alias("s")
    i = idx.alias("i")
    joined = i.join(s, _null_safe_on(i, s, groups))
    return joined.select(
        *[F.col(f"i.{c}") for c in df.columns],
        (F.col(f"i.{POS}") - F.col("s._start")).alias("_rank0"),
        F.col("s._group_n").alias("_group_n"),
    )


def ntile_from_rank(rank0: str | Column, n: str | Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 0-based rank and group size: sizes differ by at
    most one and the first ``n mod buckets`` buckets hold one row more."""
    r0 = F.col(rank0) if isinstance(rank0, str) else rank0
    nn = F.col(n) if isinstance(n, str) else n
    q = F.floor(nn / buckets).cast("long")
    rem = nn - q * buckets
    big = rem * (q + 1)
    return (
        F.when(r0 < big, F.floor(r0 / (q + 1)) + 1)
        .otherwise(rem + F.floor((r0 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def dense_codes(df: DataFrame, group: str, value: str) -> DataFrame:
    """0-based code of every distinct ``value`` within ``group``, in value order.

    Returns ``(group, value, code)`` with one row per distinct pair.
    """
    distinct = df.select(group, value).distinct()
    ranked = group_positions(distinct, [group], [value])
    return ranked.select(group, value, F.col("_rank0").alias("code"))


def running_counts(df: DataFrame, order: Sequence[str], count: str) -> DataFrame:
    """Add ``_before``: the sum of ``count`` over all rows that come earlier in the total ``order``.

    Like :func:`ordered_index`, for rows that stand for ``count`` equal ones each.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sums = ranged.groupBy("_pid").agg(F.sum(count).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_in", F.coalesce(F.sum(count).over(within), F.lit(0)))
    # one row for each partition
    return placed.join(F.broadcast(offsets), "_pid").withColumn("_before", F.col("_off") + F.col("_in")).drop("_pid", "_off", "_in")


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles per group with linear interpolation at ``p * (n - 1)``.

    Returns one row per group with ``n`` (non-null values) and one column per
    probability, named by ``names``.  Equal values are counted before anything is
    shuffled or ordered, so a value that most rows hold is one row; each quantile is then
    the value whose counts cover its position.
    """
    counts = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(
        F.count("*").alias("_c"))
    placed = running_counts(counts, [*groups, "_v"], "_c")
    totals = placed.groupBy(*groups).agg(F.min("_before").alias("_start"), F.sum("_c").alias("n"))
    v, t = placed.alias("v"), totals.alias("t")
    first = F.col("_before") - F.col("_start")

    def at(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_c")), F.col("_v")))

    where = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    found = v.join(t, _null_safe_on(v, t, groups) if groups else None).select(
        *[F.col(f"v.{g}") for g in groups], "_v", "_c", "_before", "_start", "n").groupBy(*groups, "n").agg(
        *[at(f(x)).alias(f"_{side}{k}") for k, x in enumerate(where) for side, f in (("lo", F.floor), ("hi", F.ceil))])
    return found.select(*groups, "n", *[
        (F.col(f"_lo{k}") + (F.col(f"_hi{k}") - F.col(f"_lo{k}")) * (x - F.floor(x))).alias(name)
        for k, (x, name) in enumerate(zip(where, names))])
