"""Claim analytics over the typed billing export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import whole_days
from carebook.functions.numbers import safe_div
from carebook.functions.ordering import exact_quantiles, group_positions, ntile_from_rank
from carebook.sources.claims import CLAIM_DOUBLE_COLUMNS

# Age buckets of open claims, in days since service: (label, upper bound inclusive).
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-120", 120))
AGING_OLDEST = "121+"


def carrier_key(c: str = "primary_insurance_carrier_name") -> Column:
    """Carrier name trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(F.col(c)))


def ar_aging(typed: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open claims and balances per carrier and age bucket as of a date."""
    age = F.datediff(F.lit(as_of), F.col("date_of_service"))
    bucket = None
    for label, upper in AGING_BUCKETS:
        bucket = F.when(age <= upper, label) if bucket is None else bucket.when(age <= upper, label)
    bucket = F.when(F.col("date_of_service").isNull(), "unknown").otherwise(bucket.otherwise(AGING_OLDEST))
    balance = F.coalesce("due_from_patient", F.lit(0.0)) + F.coalesce("due_from_insurance", F.lit(0.0))
    open_claims = typed.filter(F.col("date_paid_in_full").isNull())
    return open_claims.groupBy(carrier_key().alias("carrier"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(balance).alias("balance"),
        F.coalesce(F.sum("charge"), F.lit(0.0)).alias("charge"),
    )


def carrier_payment_stats(typed: DataFrame) -> DataFrame:
    """Claim counts and charge statistics per carrier."""
    both = F.col("total_payments_amount").isNotNull() & F.col("charge").isNotNull()
    agg = typed.groupBy(carrier_key().alias("carrier")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("date_paid_in_full").isNull()).alias("open_claims"),
        F.count_if(F.col("total_payments_amount") == 0).alias("unpaid_claims"),
        F.min("charge").alias("min_charge"),
        F.max("charge").alias("max_charge"),
        F.avg("charge").alias("avg_charge"),
        F.sum(F.when(both, F.col("total_payments_amount"))).alias("_paid"),
        F.sum(F.when(both, F.col("charge"))).alias("_charged"),
    )
    return agg.select(
        "carrier", "claims", "open_claims", "unpaid_claims", "min_charge", "max_charge", "avg_charge",
        F.when(F.col("_charged") != 0, safe_div("_paid", "_charged")).alias("paid_ratio"),
    )


def claims_cube(typed: DataFrame) -> DataFrame:
    """Counts and sums for every subset of class, carrier and service year."""
    rows = typed.select(
        "class", F.col("primary_insurance_carrier_name").alias("carrier"),
        F.year("date_of_service").alias("service_year"), "charge", "total_payments_amount",
    )
    return rows.cube("class", "carrier", "service_year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("charge"), F.lit(0.0)).alias("charge"),
        F.coalesce(F.sum("total_payments_amount"), F.lit(0.0)).alias("paid"),
    )


def claims_profile(typed: DataFrame, columns: tuple[str, ...] = CLAIM_DOUBLE_COLUMNS) -> DataFrame:
    """Counts, mean, deviation, range and exact quartiles of each numeric column.

    The columns are stacked into ``(column_name, value)`` once; simple
    statistics aggregate map-side and quartiles come from the distributed
    exact-quantile helper rather than a per-column in-memory percentile.
    """
    stacked = typed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("s")
    ).select("s.column_name", "s.value")
    basic = stacked.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(stacked, ["column_name"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    j = basic.join(quart.drop("n"), "column_name", "left")
    return j.select("column_name", "non_null", "nulls", "mean", "stddev", "min", "q1", "median", "q3", "max")


def charge_outliers_by_cpt(typed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Charge z-score of each line within its procedure code."""
    rows = typed.filter(F.col("charge").isNotNull() & F.col("cpt_code").isNotNull()).select(
        "claim_id", "cpt_code", "charge"
    )
    stats = rows.groupBy("cpt_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("charge").alias("mean_charge"),
        F.stddev_samp("charge").alias("stddev_charge"), F.min("charge").alias("min_charge"),
        F.max("charge").alias("max_charge"),
    )
    j = rows.join(stats, "cpt_code")
    z = F.when(F.col("stddev_charge") != 0, (F.col("charge") - F.col("mean_charge")) / F.col("stddev_charge"))
    return j.select(
        "claim_id", "cpt_code", "charge", "n", "mean_charge", "stddev_charge", "min_charge", "max_charge",
        z.alias("z"), F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_outlier"),
    )


def largest_open_balances(typed: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` open lines by outstanding balance (per-partition top-k, then merge)."""
    balance = F.coalesce("due_from_patient", F.lit(0.0)) + F.coalesce("due_from_insurance", F.lit(0.0))
    top = (
        typed.filter(F.col("date_paid_in_full").isNull())
        .select("claim_id", "account_no", "primary_insurance_carrier_name", balance.alias("balance"))
        .orderBy(F.col("balance").desc(), F.col("claim_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("balance").desc(), F.col("claim_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "claim_id", "account_no",
                      "primary_insurance_carrier_name", "balance")


def claims_above_average_charge(typed: DataFrame) -> DataFrame:
    """Lines charged above the mean charge (a scalar subquery, run once)."""
    avg = typed.select(F.avg("charge")).scalar()
    return typed.filter(F.col("charge") > avg).select("claim_id", "account_no", "charge", avg.alias("avg_charge"))


def max_charge_per_cpt(typed: DataFrame) -> DataFrame:
    """Every line carrying its code's highest charge, ties kept."""
    rows = typed.filter(F.col("cpt_code").isNotNull()).select("cpt_code", "claim_id", "charge")
    top = rows.groupBy("cpt_code").agg(F.max("charge").alias("charge")).filter(F.col("charge").isNotNull())
    return rows.join(top, ["cpt_code", "charge"]).select("cpt_code", "claim_id", "charge")


def second_highest_charge(typed: DataFrame) -> DataFrame:
    """Second-highest distinct charge per code: lines are counted per charge, then charges ranked."""
    rows = typed.filter(F.col("cpt_code").isNotNull() & F.col("charge").isNotNull())
    counts = rows.groupBy("cpt_code", "charge").agg(F.count(F.lit(1)).alias("claims_at_value"))
    highest_first = Window.partitionBy("cpt_code").orderBy(F.col("charge").desc())
    return counts.withColumn("_rank", F.row_number().over(highest_first)).filter("_rank = 2").select(
        "cpt_code", F.col("charge").alias("second_charge"), "claims_at_value")


def claim_charge_quartiles(typed: DataFrame) -> DataFrame:
    """Charge quartile within payer class (ntile(4) by charge, then claim_id).

    Ranks come from a range-partitioned global order, so a class holding most
    claims is still split over many tasks.
    """
    rows = typed.filter(F.col("charge").isNotNull()).select("claim_id", "class", "charge")
    ranked = group_positions(rows, ["class"], ["charge", "claim_id"])
    return ranked.select("claim_id", "class", "charge", ntile_from_rank("_rank0", "_group_n", 4).alias("quartile"))


def claims_trailing_30d(typed: DataFrame, days: int = 30) -> DataFrame:
    """Carrier charge over services in the trailing ``days`` days, ends inclusive.

    Lines are first summed per carrier and service date; the range window then
    runs over at most one row per carrier-day, and the result joins back on
    (carrier, date).  A carrier holding most claims therefore never sorts its
    raw lines in one task.
    """
    rows = typed.filter(F.col("date_of_service").isNotNull()).select(
        "claim_id", F.col("primary_insurance_carrier_name").alias("carrier"), "date_of_service", "charge"
    )
    daily = rows.groupBy("carrier", "date_of_service").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("charge").alias("_c")
    ).withColumn("_day", F.datediff("date_of_service", F.lit(dt.date(1970, 1, 1))))
    w = Window.partitionBy("carrier").orderBy("_day").rangeBetween(-days, 0)
    trailing = daily.select(
        "carrier", "date_of_service",
        F.sum("_n").over(w).alias("trailing_claims"),
        F.coalesce(F.sum("_c").over(w), F.lit(0.0)).alias("trailing_charge"),
    )
    r, t = rows.alias("r"), trailing.alias("t")
    j = r.join(t, F.col("r.carrier").eqNullSafe(F.col("t.carrier")) & (F.col("r.date_of_service") == F.col("t.date_of_service")))
    return j.select("r.claim_id", "r.carrier", "r.date_of_service", "r.charge",
                    F.col("t.trailing_claims").cast("long").alias("trailing_claims"), "t.trailing_charge")


def days_to_paid(typed: DataFrame) -> DataFrame:
    """``(claim_id, carrier, days)`` for claims paid in full."""
    days = whole_days("date_paid_in_full", "date_of_service")
    return typed.select("claim_id", carrier_key().alias("carrier"), days.alias("days")).filter(F.col("days").isNotNull())


def payer_days_to_pay(typed: DataFrame) -> DataFrame:
    """Count, mean, exact median and range of days to payment per carrier."""
    d = days_to_paid(typed)
    basic = d.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("paid_claims"), F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
    )
    med = exact_quantiles(d.withColumn("days", F.col("days").cast("double")), ["carrier"], "days", [0.5], ["median_days"])
    b, m = basic.alias("b"), med.alias("m")
    j = b.join(m, F.col("b.carrier").eqNullSafe(F.col("m.carrier")), "left")
    return j.select("b.carrier", "b.paid_claims", "b.avg_days", "m.median_days", "b.min_days", "b.max_days")


def days_to_pay_quantiles_approx(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to payment per carrier.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy``), which merges map-side and never holds a group's values.
    """
    d = days_to_paid(typed)
    return d.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("paid_claims"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select("carrier", "paid_claims", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def top_cpt_per_location(typed: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` procedure codes per location by average payment."""
    agg = (
        typed.filter(F.col("cpt_code").isNotNull() & F.col("total_payments_amount").isNotNull())
        .groupBy("location_of_service_name", "cpt_code")
        .agg(F.avg("total_payments_amount").alias("avg_paid"), F.count(F.lit(1)).alias("claims"))
    )
    w = Window.partitionBy("location_of_service_name").orderBy(F.col("avg_paid").desc(), F.col("cpt_code").asc())
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def claim_json_export(typed: DataFrame) -> DataFrame:
    """One JSON document per line; null fields are omitted by ``to_json``."""
    payments = F.filter(
        F.array("first_payment_amount", "second_payment_amount", "third_payment_amount", "last_payment_amount"),
        lambda x: x.isNotNull(),
    )
    doc = F.struct(
        F.col("claim_id"), F.col("account_no"), F.date_format("date_of_service", "yyyy-MM-dd").alias("date_of_service"),
        F.col("charge"), payments.alias("payments"),
        F.struct(F.col("primary_insurance_carrier_name").alias("name"), F.col("class")).alias("carrier"),
    )
    return typed.select("claim_id", F.to_json(doc, {"ignoreNullFields": "true"}).alias("doc"))
