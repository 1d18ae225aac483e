"""Claim jobs: typed ingestion, analytics, quality, features and forecasts."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.operators import claims as cl
from carebook.operators import forecast as fc
from carebook.operators.quality import claims_quality_report as _quality
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed as _typed
from carebook.sources.tables import read_table


def typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims as a lazy projection of the export (nothing written)."""
    return _typed(read_table(spark, data_dir, "claims"))


def claims_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with its explicit schema, coerce types and write the typed table."""
    out = fresh_path(spark, "claims_typed")
    typed_claims(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ar_aging(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open claims and balances by carrier and age bucket."""
    return cl.ar_aging(typed_claims(spark, data_dir), as_of)


def carrier_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts and charge statistics per carrier."""
    return cl.carrier_payment_stats(typed_claims(spark, data_dir))


def claims_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums over every subset of class, carrier and year."""
    return cl.claims_cube(typed_claims(spark, data_dir))


def claims_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric column of the typed claims."""
    return cl.claims_profile(typed_claims(spark, data_dir))


def charge_outliers_by_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge z-scores within procedure code."""
    return cl.charge_outliers_by_cpt(typed_claims(spark, data_dir))


def largest_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred open lines with the largest balance."""
    return cl.largest_open_balances(typed_claims(spark, data_dir))


def claims_above_average_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines charged above the mean charge."""
    return cl.claims_above_average_charge(typed_claims(spark, data_dir))


def max_charge_per_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carrying their code's highest charge."""
    return cl.max_charge_per_cpt(typed_claims(spark, data_dir))


def second_highest_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-highest distinct charge per code."""
    return cl.second_highest_charge(typed_claims(spark, data_dir))


def claim_charge_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge quartile within payer class."""
    return cl.claim_charge_quartiles(typed_claims(spark, data_dir))


def claims_trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier charge over the trailing 30 days of service."""
    return cl.claims_trailing_30d(typed_claims(spark, data_dir))


def payer_days_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to payment in full per carrier, with exact median."""
    return cl.payer_days_to_pay(typed_claims(spark, data_dir))


def days_to_pay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to payment per carrier."""
    return cl.days_to_pay_quantiles_approx(typed_claims(spark, data_dir))


def top_cpt_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five procedure codes per location by average payment."""
    return cl.top_cpt_per_location(typed_claims(spark, data_dir))


def claim_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per claim line."""
    return cl.claim_json_export(typed_claims(spark, data_dir))


def claims_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the export's data-quality rules, written per run."""
    claims = read_table(spark, data_dir, "claims")
    out = fresh_path(spark, "claims_quality_report")
    _quality(claims).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def claim_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and 24 features per claim."""
    return fc.claim_features_extended(typed_claims(spark, data_dir))


def claim_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and seven features per claim."""
    return fc.claim_features_basic(typed_claims(spark, data_dir))


def claim_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of modelable claims."""
    return fc.claim_train_test_split(claim_features_extended(spark, data_dir))


def claim_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each forecast feature over modelable claims."""
    rows = fc.modelable(claim_features_extended(spark, data_dir), fc.EXTENDED_FEATURES)
    return fc.feature_medians(rows, (*fc.EXTENDED_FEATURES, fc.LABEL))


def _forecast(spark: SparkSession, data_dir: str, name: str, features: DataFrame, cols: tuple[str, ...],
              learner: str, scale: bool, score: Callable[..., DataFrame] = fc.score_open_claims) -> DataFrame:
    typed = typed_claims(spark, data_dir)
    feats = features.persist()
    model = fc.fit_forecast(feats, cols, learner=learner, scale=scale)
    root = fresh_path(spark, name)
    model.model.write().overwrite().save(f"{root}/model")
    metrics = {
        "mae_days": model.mae, "baseline_mae_days": model.baseline_mae, "train_rows": model.train_rows,
        "test_rows": model.test_rows, "medians": model.medians,
        "scaling": {k: list(v) for k, v in (model.scaling or {}).items()},
    }
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").text(f"{root}/metrics")
    score(model, typed, feats, cols).write.mode("overwrite").parquet(f"{root}/predictions")
    feats.unpersist()
    return spark.read.parquet(f"{root}/predictions")


def payment_forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the extended features; predictions for open claims."""
    feats = fc.claim_features_extended(typed_claims(spark, data_dir))
    return _forecast(spark, data_dir, "payment_forecast_gbt", feats, fc.EXTENDED_FEATURES, "gbt", False)


def payment_forecast_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the scaled basic features; predictions for open claims."""
    feats = fc.claim_features_basic(typed_claims(spark, data_dir))
    return _forecast(spark, data_dir, "payment_forecast_rf", feats, fc.BASIC_FEATURES, "rf", True)


def payment_forecast_honest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on facts known while a claim is open; predictions for all rows, with outcomes."""
    feats = fc.claim_features_extended(typed_claims(spark, data_dir)).drop("last_payment_gap")
    return _forecast(spark, data_dir, "payment_forecast_honest", feats, fc.OPEN_FEATURES, "gbt", False, fc.score_all_claims)


def cash_receipts_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Expected receipts from open claims per carrier and month, by the forecast of their payment."""
    out = fresh_path(spark, "cash_receipts_forecast")
    fc.cash_receipts(payment_forecast_honest(spark, data_dir), typed_claims(spark, data_dir), as_of).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END AS {c}")


def _num_sql(c: str) -> str:
    v = f"TRY_CAST({c} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf({v}) AND NOT isnan({v}) THEN {v} END AS {c}")


CLAIMS_TYPED_SQL = (
    "SELECT claim_id, account_no, "
    + ", ".join(_date_sql(c) for c in ("date_of_service", "primary_first_filed_date", "date_of_batch",
                                       "last_payment_date", "date_paid_in_full"))
    + ", "
    + ", ".join(_num_sql(c) for c in ("charge", "units", "insurance_expected", "primary_insurance_allowed"))
    + ", total_payments_amount, due_from_patient, due_from_insurance, first_payment_amount, "
      "second_payment_amount, third_payment_amount, last_payment_amount, secondary_insurance_code, cpt_code, "
      "primary_insurance_carrier_name, secondary_carrier_name, class, provider_of_service_name, "
      "referrer_of_service_name, location_of_service_name, provider_category_code FROM claims"
)

TYPED = f"typed AS ({CLAIMS_TYPED_SQL})"

AR_AGING_SQL = f"""
WITH {TYPED}
SELECT upper(trim(primary_insurance_carrier_name)) AS carrier,
       CASE WHEN date_of_service IS NULL THEN 'unknown'
            WHEN DATE '2024-12-31' - date_of_service <= 30 THEN '0-30'
            WHEN DATE '2024-12-31' - date_of_service <= 60 THEN '31-60'
            WHEN DATE '2024-12-31' - date_of_service <= 90 THEN '61-90'
            WHEN DATE '2024-12-31' - date_of_service <= 120 THEN '91-120' ELSE '121+' END AS bucket,
       count(*) AS claims, sum(coalesce(due_from_patient, 0) + coalesce(due_from_insurance, 0)) AS balance,
       coalesce(sum(charge), 0.0) AS charge
FROM typed WHERE date_paid_in_full IS NULL GROUP BY ALL
"""

CARRIER_PAYMENT_STATS_SQL = f"""
WITH {TYPED}
SELECT upper(trim(primary_insurance_carrier_name)) AS carrier, count(*) AS claims,
       count(*) FILTER (date_paid_in_full IS NULL) AS open_claims,
       count(*) FILTER (total_payments_amount = 0) AS unpaid_claims,
       min(charge) AS min_charge, max(charge) AS max_charge, avg(charge) AS avg_charge,
       CASE WHEN sum(charge) FILTER (charge IS NOT NULL AND total_payments_amount IS NOT NULL) <> 0 THEN
         sum(total_payments_amount) FILTER (charge IS NOT NULL AND total_payments_amount IS NOT NULL) /
         sum(charge) FILTER (charge IS NOT NULL AND total_payments_amount IS NOT NULL) END AS paid_ratio
FROM typed GROUP BY ALL
"""

CLAIMS_CUBE_SQL = f"""
WITH {TYPED}, r AS (
  SELECT class, primary_insurance_carrier_name AS carrier, CAST(year(date_of_service) AS INTEGER) AS service_year,
         charge, total_payments_amount FROM typed)
SELECT class, carrier, service_year, grouping(class, carrier, service_year) AS grouping_id, count(*) AS claims,
       coalesce(sum(charge), 0.0) AS charge, coalesce(sum(total_payments_amount), 0.0) AS paid
FROM r GROUP BY CUBE (class, carrier, service_year)
"""

_PROFILE_COLUMNS = (
    "charge", "units", "insurance_expected", "primary_insurance_allowed", "total_payments_amount",
    "due_from_patient", "due_from_insurance", "first_payment_amount", "second_payment_amount",
    "third_payment_amount", "last_payment_amount",
)
CLAIMS_PROFILE_SQL = f"""
WITH {TYPED}, s AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM typed" for c in _PROFILE_COLUMNS)})
SELECT column_name, count(value) AS non_null, count(*) - count(value) AS nulls, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM s GROUP BY column_name
"""

CHARGE_OUTLIERS_BY_CPT_SQL = f"""
WITH {TYPED}, r AS (SELECT claim_id, cpt_code, charge FROM typed WHERE charge IS NOT NULL AND cpt_code IS NOT NULL),
st AS (SELECT cpt_code, count(*) AS n, avg(charge) AS mean_charge, stddev_samp(charge) AS stddev_charge,
              min(charge) AS min_charge, max(charge) AS max_charge FROM r GROUP BY cpt_code)
SELECT claim_id, cpt_code, charge, n, mean_charge, stddev_charge, min_charge, max_charge,
       CASE WHEN stddev_charge <> 0 THEN (charge - mean_charge) / stddev_charge END AS z,
       coalesce(abs(CASE WHEN stddev_charge <> 0 THEN (charge - mean_charge) / stddev_charge END) > 3, false) AS is_outlier
FROM r JOIN st USING (cpt_code)
"""

LARGEST_OPEN_BALANCES_SQL = f"""
WITH {TYPED}
SELECT row_number() OVER (ORDER BY balance DESC, claim_id) AS rank, claim_id, account_no,
       primary_insurance_carrier_name, balance
FROM (SELECT *, coalesce(due_from_patient, 0) + coalesce(due_from_insurance, 0) AS balance
      FROM typed WHERE date_paid_in_full IS NULL)
ORDER BY balance DESC, claim_id LIMIT 100
"""

CLAIMS_ABOVE_AVERAGE_CHARGE_SQL = f"""
WITH {TYPED}
SELECT claim_id, account_no, charge, (SELECT avg(charge) FROM typed) AS avg_charge
FROM typed WHERE charge > (SELECT avg(charge) FROM typed)
"""

MAX_CHARGE_PER_CPT_SQL = f"""
WITH {TYPED}
SELECT cpt_code, claim_id, charge FROM typed t
WHERE cpt_code IS NOT NULL AND charge = (SELECT max(charge) FROM typed u WHERE u.cpt_code = t.cpt_code)
"""

SECOND_HIGHEST_CHARGE_SQL = f"""
WITH {TYPED}, d AS (
  SELECT cpt_code, charge, dense_rank() OVER (PARTITION BY cpt_code ORDER BY charge DESC) AS r
  FROM (SELECT DISTINCT cpt_code, charge FROM typed WHERE cpt_code IS NOT NULL AND charge IS NOT NULL))
SELECT d.cpt_code, d.charge AS second_charge,
       (SELECT count(*) FROM typed t WHERE t.cpt_code = d.cpt_code AND t.charge = d.charge) AS claims_at_value
FROM d WHERE r = 2
"""

CLAIM_CHARGE_QUARTILES_SQL = f"""
WITH {TYPED}
SELECT claim_id, class, charge, ntile(4) OVER (PARTITION BY class ORDER BY charge, claim_id) AS quartile
FROM typed WHERE charge IS NOT NULL
"""

CLAIMS_TRAILING_30D_SQL = f"""
WITH {TYPED}, r AS (
  SELECT claim_id, primary_insurance_carrier_name AS carrier, date_of_service, charge FROM typed
  WHERE date_of_service IS NOT NULL)
SELECT a.claim_id, a.carrier, a.date_of_service, a.charge, count(*) AS trailing_claims,
       coalesce(sum(b.charge), 0.0) AS trailing_charge
FROM r a JOIN r b ON a.carrier IS NOT DISTINCT FROM b.carrier
  AND b.date_of_service BETWEEN a.date_of_service - 30 AND a.date_of_service
GROUP BY a.claim_id, a.carrier, a.date_of_service, a.charge
"""

PAYER_DAYS_TO_PAY_SQL = f"""
WITH {TYPED}, d AS (
  SELECT upper(trim(primary_insurance_carrier_name)) AS carrier, date_paid_in_full - date_of_service AS days
  FROM typed WHERE date_paid_in_full IS NOT NULL AND date_of_service IS NOT NULL)
SELECT carrier, count(*) AS paid_claims, avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days,
       min(days) AS min_days, max(days) AS max_days
FROM d GROUP BY carrier
"""

TOP_CPT_PER_LOCATION_SQL = f"""
WITH {TYPED}, a AS (
  SELECT location_of_service_name, cpt_code, avg(total_payments_amount) AS avg_paid, count(*) AS claims
  FROM typed WHERE cpt_code IS NOT NULL AND total_payments_amount IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY location_of_service_name ORDER BY avg_paid DESC, cpt_code) AS rank
  FROM a) WHERE rank <= 5
"""

CLAIM_FEATURES_BASIC_SQL = f"""
WITH {TYPED}
SELECT claim_id, account_no, date_of_service,
       CAST(date_paid_in_full - date_of_service AS INTEGER) AS days_to_paid_in_full,
       CAST(primary_first_filed_date - date_of_service AS INTEGER) AS filed_delay,
       CAST(date_of_batch - date_of_service AS INTEGER) AS batch_delay,
       CAST(last_payment_date - date_of_service AS INTEGER) AS last_payment_gap,
       CASE WHEN charge <> 0 THEN total_payments_amount / charge END AS partial_payment_ratio,
       charge - total_payments_amount AS balance_remaining,
       CAST(coalesce(first_payment_amount > 0, false) AS INTEGER) + CAST(coalesce(second_payment_amount > 0, false) AS INTEGER)
         + CAST(coalesce(third_payment_amount > 0, false) AS INTEGER) AS payment_count,
       CAST(secondary_insurance_code IS NOT NULL AS INTEGER) AS has_secondary
FROM typed
"""

CLAIMS_QUALITY_REPORT_SQL = f"""
WITH {TYPED}, j AS (
  SELECT c.date_of_service AS dos_text, t.*
  FROM claims c POSITIONAL JOIN typed t)
SELECT 'claim_id_repeated' AS rule, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM claims
        WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'service_date_missing', count(*) FILTER (dos_text IS NULL) FROM j
UNION ALL SELECT 'service_date_unparseable', count(*) FILTER (dos_text IS NOT NULL AND date_of_service IS NULL) FROM j
UNION ALL SELECT 'charge_unparseable', count(*) FILTER (charge IS NULL) FROM j
UNION ALL SELECT 'charge_not_positive', count(*) FILTER (charge <= 0) FROM j
UNION ALL SELECT 'paid_before_service', count(*) FILTER (date_paid_in_full < date_of_service) FROM j
UNION ALL SELECT 'filed_before_service', count(*) FILTER (primary_first_filed_date < date_of_service) FROM j
UNION ALL SELECT 'payments_exceed_charge', count(*) FILTER (total_payments_amount > charge) FROM j
UNION ALL SELECT 'carrier_missing', count(*) FILTER (primary_insurance_carrier_name IS NULL
              OR length(regexp_replace(primary_insurance_carrier_name, '^\\s+|\\s+$', '', 'g')) = 0) FROM j
"""

ORACLE_SQL = {
    "claims_typed": CLAIMS_TYPED_SQL,
    "ar_aging": AR_AGING_SQL,
    "carrier_payment_stats": CARRIER_PAYMENT_STATS_SQL,
    "claims_cube": CLAIMS_CUBE_SQL,
    "claims_profile": CLAIMS_PROFILE_SQL,
    "charge_outliers_by_cpt": CHARGE_OUTLIERS_BY_CPT_SQL,
    "largest_open_balances": LARGEST_OPEN_BALANCES_SQL,
    "claims_above_average_charge": CLAIMS_ABOVE_AVERAGE_CHARGE_SQL,
    "max_charge_per_cpt": MAX_CHARGE_PER_CPT_SQL,
    "second_highest_charge": SECOND_HIGHEST_CHARGE_SQL,
    "claim_charge_quartiles": CLAIM_CHARGE_QUARTILES_SQL,
    "claims_trailing_30d": CLAIMS_TRAILING_30D_SQL,
    "payer_days_to_pay": PAYER_DAYS_TO_PAY_SQL,
    "top_cpt_per_location": TOP_CPT_PER_LOCATION_SQL,
    "claim_features_basic": CLAIM_FEATURES_BASIC_SQL,
    "claims_quality_report": CLAIMS_QUALITY_REPORT_SQL,
}

_ENCODED = ("cpt_code", "primary_insurance_carrier_name", "secondary_carrier_name", "class",
            "provider_of_service_name", "referrer_of_service_name", "location_of_service_name",
            "provider_category_code")

CLAIM_FEATURES_EXTENDED_SQL = f"""
WITH {TYPED}, texts AS (
  {" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS col, coalesce(CAST({c} AS VARCHAR), 'nan') AS txt FROM typed" for c in _ENCODED)}
), enc AS (
  SELECT col, txt, CAST(dense_rank() OVER (PARTITION BY col ORDER BY txt) - 1 AS INTEGER) AS code FROM texts
)
SELECT claim_id, account_no, date_of_service,
       CAST(date_paid_in_full - date_of_service AS INTEGER) AS days_to_paid_in_full,
       CAST(primary_first_filed_date - date_of_service AS INTEGER) AS filed_delay,
       CAST(date_of_batch - date_of_service AS INTEGER) AS batch_delay,
       CAST(date_paid_in_full - last_payment_date AS INTEGER) AS last_payment_gap,
       CASE WHEN charge <> 0 THEN total_payments_amount / charge END AS partial_payment_ratio,
       due_from_patient + due_from_insurance AS balance_remaining,
       CAST(coalesce(first_payment_amount <> 0, false) AS INTEGER) + CAST(coalesce(second_payment_amount <> 0, false) AS INTEGER)
         + CAST(coalesce(third_payment_amount <> 0, false) AS INTEGER)
         + CAST(coalesce(last_payment_amount <> 0, false) AS INTEGER) AS payment_count,
       CAST(secondary_insurance_code IS NOT NULL AS INTEGER) AS has_secondary,
       charge, insurance_expected, primary_insurance_allowed, units,
       CASE WHEN units + 1 <> 0 THEN charge / (units + 1) END AS charge_per_unit,
       CASE WHEN charge + 1 <> 0 THEN insurance_expected / (charge + 1) END AS insurance_expected_ratio,
       CASE WHEN charge + 1 <> 0 THEN primary_insurance_allowed / (charge + 1) END AS primary_allowed_ratio,
       CASE WHEN charge > -1 THEN ln(1 + charge) END AS log_charge,
       CASE WHEN units > -1 THEN ln(1 + units) END AS log_units,
       {", ".join(f"(SELECT code FROM enc WHERE col = '{c}' AND txt = coalesce(CAST(typed.{c} AS VARCHAR), 'nan')) AS {c}_enc" for c in _ENCODED)}
FROM typed
"""

_MEDIAN_FEATURES = (
    "filed_delay", "batch_delay", "last_payment_gap", "partial_payment_ratio", "balance_remaining",
    "payment_count", "has_secondary", "charge", "insurance_expected", "primary_insurance_allowed", "units",
    "charge_per_unit", "insurance_expected_ratio", "primary_allowed_ratio", "log_charge", "log_units",
    *[f"{c}_enc" for c in _ENCODED], "days_to_paid_in_full",
)

CLAIM_FEATURE_MEDIANS_SQL = f"""
WITH f AS ({CLAIM_FEATURES_EXTENDED_SQL}), m AS (
  SELECT * FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MEDIAN_FEATURES)})
{" UNION ALL ".join(f"SELECT '{c}' AS feature, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, count({c}) AS n FROM m" for c in _MEDIAN_FEATURES)}
"""

ORACLE_SQL["claim_features_extended"] = CLAIM_FEATURES_EXTENDED_SQL
ORACLE_SQL["claim_feature_medians"] = CLAIM_FEATURE_MEDIANS_SQL
