"""Data-quality rules for the billing export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions.text import strip_ws
from carebook.sources.claims import claims_typed

# Rule names of the billing-export quality report, in report order.
CLAIM_RULES = (
    "claim_id_repeated", "service_date_missing", "service_date_unparseable", "charge_unparseable",
    "charge_not_positive", "paid_before_service", "filed_before_service", "payments_exceed_charge",
    "carrier_missing",
)


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def claims_quality_report(claims: DataFrame) -> DataFrame:
    """One row per rule with the number of export rows breaking it.

    The raw text and its typed form come from one projection of the same scan;
    every rule aggregates in a single pass, and repeated ids come from one
    grouped count.  A comparison with a null is never a violation.
    """
    both = claims.select("*", F.col("date_of_service").alias("_dos_text"), F.col("charge").alias("_charge_text"))
    t = claims_typed(both)
    dos, charge = F.col("date_of_service"), F.col("charge")
    rules = {
        "service_date_missing": F.col("_dos_text").isNull(),
        "service_date_unparseable": F.col("_dos_text").isNotNull() & dos.isNull(),
        "charge_unparseable": charge.isNull(),
        "charge_not_positive": _flag(charge <= 0),
        "paid_before_service": _flag(F.col("date_paid_in_full") < dos),
        "filed_before_service": _flag(F.col("primary_first_filed_date") < dos),
        "payments_exceed_charge": _flag(F.col("total_payments_amount") > charge),
        "carrier_missing": _flag(F.length(strip_ws("primary_insurance_carrier_name")) == 0)
        | F.col("primary_insurance_carrier_name").isNull(),
    }
    counts = t.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    repeated = (
        claims.filter(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("claim_id_repeated"))
    )
    parts = [repeated.select(F.lit("claim_id_repeated").alias("rule"), F.col("claim_id_repeated").alias("violations"))]
    parts.append(
        counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("violations")) for name in rules
        ])).alias("r")).select("r.rule", "r.violations")
    )
    return parts[0].unionByName(parts[1])
