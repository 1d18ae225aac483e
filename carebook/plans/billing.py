"""Billing jobs: receivables in validated layers, denials, and checks of a whole export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carebook.operators import billing
from carebook.operators.export_check import check_export, unconvertible_rows
from carebook.plans.changes import CLAIM_CDC_APPLY_SQL, WINNER_ORDER
from carebook.plans.claims import TYPED
from carebook.plans.remits import REMIT_FLATTEN_SQL, REMIT_PARSE_SQL
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.publish import publish, write_checked
from carebook.sources.tables import SCHEMAS, read_table

_INPUTS = ("claims", "claim_events", "remit_messages")


def build_billing_layers(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the inputs unchanged (bronze), checked claims and remittances (silver), and receivables (gold)."""
    bronze = {}
    for name in _INPUTS:
        read_table(spark, data_dir, name).write.parquet(f"{folder}/bronze/{name}")
        bronze[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/bronze/{name}")
    silver = {}
    for name, checked in (
            ("claims", billing.checked_claims(claims_typed(bronze["claims"]), bronze["claim_events"])),
            ("remittances", billing.checked_remittances(bronze["remit_messages"]))):
        paths = write_checked(checked, f"{folder}/silver/{name}")
        silver[name] = spark.read.schema(checked.drop("is_valid").schema).parquet(paths["clean"])
    billing.receivables(silver["claims"], silver["remittances"]).write.parquet(f"{folder}/gold")


def billing_medallion(spark: SparkSession, data_dir: str, root: str | None = None, run: str = "first") -> DataFrame:
    """Monthly receivables per carrier, with all layers below ``root`` published together as ``run``."""
    folder = publish(spark, root or fresh_path(spark, "billing_medallion"), run,
                     lambda path: build_billing_layers(spark, data_dir, path))
    return spark.read.parquet(f"{folder}/gold")


def denial_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied claims with later payments and open balances."""
    return billing.denial_followup(claims_typed(read_table(spark, data_dir, "claims")), read_table(spark, data_dir, "remit_messages"))


def claims_export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the billing export against those of the typed claims.

    The report is written, and so are the rows with values that do not convert.
    """
    export = read_table(spark, data_dir, "claims")
    expected = claims_typed(export).schema
    root = fresh_path(spark, "claims_export_check")
    check_export(export, expected).write.parquet(f"{root}/report")
    unconvertible_rows(export, expected).write.parquet(f"{root}/errors")
    return spark.read.parquet(f"{root}/report")


def _report(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a report to a folder of its own and read it back."""
    path = fresh_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def payer_underpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled claims paid below expectation, per carrier and procedure."""
    return _report(spark, "payer_underpayments", billing.payer_underpayments(claims_typed(read_table(spark, data_dir, "claims"))))


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end roll-forward of receivables per carrier."""
    typed = claims_typed(read_table(spark, data_dir, "claims"))
    return _report(spark, "receivables_rollforward", billing.receivables_rollforward(typed, read_table(spark, data_dir, "claim_events")))


def patient_statements(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What each patient still owes, per account; the statements are also written as JSON documents, one a line."""
    statements = _report(spark, "patient_statements", billing.patient_statements(claims_typed(read_table(spark, data_dir, "claims")), as_of))
    statements.write.json(fresh_path(spark, "patient_statement_documents"))
    return statements


# ---------------------------------------------------------------- reference SQL (DuckDB)

BILLING_MEDALLION_SQL = f"""
WITH {TYPED}, current AS ({CLAIM_CDC_APPLY_SQL}), parsed AS ({REMIT_PARSE_SQL}),
  remitted AS (SELECT claim_id, sum(paid_total) AS r FROM parsed WHERE parsed AND claim_id IS NOT NULL GROUP BY ALL)
SELECT upper(trim(primary_insurance_carrier_name)) AS carrier, strftime(date_of_service, '%Y-%m') AS month,
       count(*) AS claims, coalesce(sum(charge), 0) AS charge, coalesce(sum(c.total_payments_amount), 0) AS paid,
       coalesce(sum(r), 0) AS remitted, count(*) FILTER (c.date_paid_in_full IS NULL) AS open_claims,
       coalesce(sum(coalesce(c.due_from_patient, 0) + coalesce(c.due_from_insurance, 0))
                FILTER (c.date_paid_in_full IS NULL), 0) AS open_balance
FROM typed JOIN current c USING (claim_id) LEFT JOIN remitted USING (claim_id)
WHERE date_of_service IS NOT NULL AND charge IS NOT NULL GROUP BY ALL
"""

DENIAL_FOLLOWUP_SQL = f"""
WITH {TYPED}, flat AS ({REMIT_FLATTEN_SQL}),
  lines AS (
    SELECT msg_id, line_pos, any_value(claim_id) AS claim_id, any_value(paid) AS paid, any_value(received_at) AS received_at,
           list(adj_code) FILTER (regexp_full_match(adj_code, '[^-]*-(16|97|197|204)')) AS codes
    FROM flat JOIN remit_messages USING (msg_id) GROUP BY ALL),
  denied AS (
    SELECT claim_id, count(*) AS denied_lines, list_sort(list_distinct(flatten(list(codes)))) AS denial_codes,
           min(received_at) AS first_denied_at
    FROM lines WHERE codes IS NOT NULL GROUP BY ALL),
  later AS (
    SELECT claim_id, sum(paid) AS paid_later, min(received_at) AS recovered_at
    FROM lines JOIN denied USING (claim_id)
    WHERE codes IS NULL AND received_at > first_denied_at AND paid > 0 GROUP BY ALL)
SELECT *, CASE WHEN recovered THEN 'recovered' WHEN open_balance > 0 THEN 'open' ELSE 'closed' END AS status
FROM (
  SELECT claim_id, denied_lines, denial_codes, first_denied_at, coalesce(paid_later, 0) AS paid_later,
         CAST(floor((epoch(recovered_at) - epoch(first_denied_at)) / 86400) AS INTEGER) AS recovery_days,
         CASE WHEN date_paid_in_full IS NULL THEN coalesce(due_from_patient, 0) + coalesce(due_from_insurance, 0) ELSE 0 END
           AS open_balance, recovered_at IS NOT NULL AS recovered
  FROM typed JOIN denied USING (claim_id) LEFT JOIN later USING (claim_id))
"""

PAYER_UNDERPAYMENTS_SQL = f"""
WITH {TYPED}, r AS (
  SELECT upper(trim(primary_insurance_carrier_name)) AS carrier, cpt_code, coalesce(total_payments_amount, 0) AS paid,
         insurance_expected AS expected
  FROM typed WHERE date_paid_in_full IS NOT NULL AND insurance_expected IS NOT NULL)
SELECT carrier, cpt_code, count(*) AS claims, count(*) FILTER (expected - paid > 0.005) AS underpaid_claims,
       sum(expected) AS expected, sum(paid) AS paid, coalesce(sum(expected - paid) FILTER (expected - paid > 0.005), 0) AS shortfall,
       quantile_cont(paid / expected, 0.5) FILTER (expected <> 0) AS typical_ratio
FROM r GROUP BY ALL
"""

# compares every claim's state at every month's end
RECEIVABLES_ROLLFORWARD_SQL = f"""
WITH {TYPED},
  months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS m
    FROM claim_events),
  states AS (
    SELECT m, claim_id, op <> 'D' AS there,
           CASE WHEN date_paid_in_full IS NOT NULL THEN 0 ELSE coalesce(due_from_patient, 0) + coalesce(due_from_insurance, 0) END AS balance
    FROM months JOIN claim_events ON changed_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, claim_id ORDER BY {WINNER_ORDER}) = 1),
  carriers AS (
    SELECT claim_id, upper(trim(primary_insurance_carrier_name)) AS carrier
    FROM (SELECT DISTINCT claim_id FROM claim_events) LEFT JOIN typed USING (claim_id)),
  pairs AS (
    SELECT carrier, months.m, CASE WHEN o.there THEN o.balance END AS old, CASE WHEN n.there THEN n.balance END AS new
    FROM carriers CROSS JOIN months LEFT JOIN states n ON n.m = months.m AND n.claim_id = carriers.claim_id
         LEFT JOIN states o ON o.m = months.m - INTERVAL 1 MONTH AND o.claim_id = carriers.claim_id)
SELECT carrier, strftime(m, '%Y-%m') AS month, coalesce(sum(old), 0) AS opening_balance,
       coalesce(sum(new) FILTER (old IS NULL), 0) AS new_balance, coalesce(sum(new - old) FILTER (new > old), 0) AS increases,
       coalesce(sum(old - new) FILTER (new < old), 0) AS decreases, coalesce(sum(old) FILTER (new IS NULL), 0) AS removed_balance,
       coalesce(sum(new), 0) AS closing_balance, count(new) AS closing_claims
FROM pairs GROUP BY ALL
"""

PATIENT_STATEMENTS_SQL = f"""
WITH {TYPED}, unpaid AS (SELECT * FROM typed WHERE date_paid_in_full IS NULL),
  pending AS (SELECT account_no, coalesce(sum(due_from_insurance), 0) AS insurance_pending FROM unpaid GROUP BY ALL)
SELECT account_no,
       list({{'claim_id': claim_id, 'date_of_service': date_of_service, 'cpt_code': cpt_code, 'charge': charge,
              'paid': total_payments_amount, 'due': due_from_patient}} ORDER BY date_of_service NULLS LAST, claim_id) AS lines,
       sum(due_from_patient) AS amount_due, date_diff('day', min(date_of_service), DATE '2024-12-31') AS oldest_days,
       any_value(insurance_pending) AS insurance_pending
FROM unpaid JOIN pending USING (account_no) WHERE due_from_patient > 0 GROUP BY ALL
"""

ORACLE_SQL = {
    "patient_statements": PATIENT_STATEMENTS_SQL,
    "billing_medallion": BILLING_MEDALLION_SQL,
    "denial_followup": DENIAL_FOLLOWUP_SQL,
    "payer_underpayments": PAYER_UNDERPAYMENTS_SQL,
    "receivables_rollforward": RECEIVABLES_ROLLFORWARD_SQL,
}
