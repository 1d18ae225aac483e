"""Remittance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebook.operators import remit
from carebook.sources.claims import claims_typed
from carebook.sources.tables import read_table


def _msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "remit_messages")


def remit_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every remittance under one merged schema."""
    return remit.remit_parse(_msgs(spark, data_dir))


def remit_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment line and adjustment."""
    return remit.remit_flatten(_msgs(spark, data_dir))


def adjustment_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustments per payer and reason code."""
    return remit.adjustment_reason_summary(remit.remit_flatten(_msgs(spark, data_dir)))


def remit_adjustment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment codes per remittance as arrays."""
    return remit.remit_adjustment_codes(_msgs(spark, data_dir))


def remit_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and mistyped fields of every remittance."""
    return remit.remit_schema_validation(_msgs(spark, data_dir))


def remit_bad_records(spark: SparkSession, data_dir: str, mode: str = "permissive") -> DataFrame:
    """Remittance bodies read as JSON records in permissive, drop or fail mode."""
    return remit.remit_bad_records(_msgs(spark, data_dir), mode)


def charge_vs_remit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim charge against ALL and ANY remitted line payments."""
    return remit.charge_vs_remit_lines(claims_typed(read_table(spark, data_dir, "claims")), _msgs(spark, data_dir))


def claim_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded against remitted payments per claim."""
    return remit.claim_payment_reconciliation(claims_typed(read_table(spark, data_dir, "claims")), _msgs(spark, data_dir))


def unremitted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines without a readable remittance."""
    return remit.unremitted_claims(read_table(spark, data_dir, "claims"), _msgs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED = """(SELECT msg_id, payer, body FROM remit_messages
              WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"""

_LINES = f"""(SELECT m.msg_id, m.payer, TRY_CAST(json_extract_string(m.body, '$.claim_id') AS BIGINT) AS claim_id,
                     u.pos - 1 AS line_pos, TRY_CAST(json_extract_string(u.l, '$.paid') AS DOUBLE) AS paid, u.l
              FROM {_PARSED} m,
                   LATERAL (SELECT unnest(json_extract(m.body, '$.lines[*]')) AS l,
                                   generate_subscripts(json_extract(m.body, '$.lines[*]'), 1) AS pos) u)"""

UNREMITTED_CLAIMS_SQL = f"""
SELECT claim_id, account_no, date_of_service, date_paid_in_full IS NULL AS is_open FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM {_PARSED} m
                  WHERE TRY_CAST(json_extract_string(m.body, '$.claim_id') AS BIGINT) = c.claim_id)
"""

CLAIM_PAYMENT_RECONCILIATION_SQL = f"""
WITH msgs AS (
  SELECT TRY_CAST(json_extract_string(body, '$.claim_id') AS BIGINT) AS claim_id, count(DISTINCT msg_id) AS n
  FROM {_PARSED} GROUP BY 1
), lines AS (SELECT claim_id, sum(paid) AS remitted FROM {_LINES} GROUP BY 1)
SELECT c.claim_id, c.total_payments_amount AS recorded,
       CASE WHEN coalesce(m.n, 0) > 0 THEN l.remitted END AS remitted, coalesce(m.n, 0) AS remit_messages,
       c.total_payments_amount - CASE WHEN coalesce(m.n, 0) > 0 THEN l.remitted END AS difference,
       CASE WHEN coalesce(m.n, 0) = 0 THEN 'no_remit'
            WHEN abs(c.total_payments_amount - l.remitted) <= 0.01 THEN 'match'
            WHEN c.total_payments_amount IS NULL OR l.remitted IS NULL THEN 'unknown' ELSE 'mismatch' END AS status
FROM claims c LEFT JOIN msgs m USING (claim_id) LEFT JOIN lines l USING (claim_id)
"""

ADJUSTMENT_REASON_SUMMARY_SQL = f"""
WITH a AS (
  SELECT l.msg_id, l.payer, json_extract_string(x.a, '$.code') AS adj_code,
         TRY_CAST(json_extract_string(x.a, '$.amount') AS DOUBLE) AS adj_amount
  FROM {_LINES} l, LATERAL (SELECT unnest(json_extract(l.l, '$.adjustments[*]')) AS a) x)
SELECT payer, adj_code, split_part(adj_code, '-', 1) AS group_code, count(*) AS adjustments,
       count(DISTINCT msg_id) AS messages, coalesce(sum(adj_amount), 0.0) AS amount
FROM a WHERE adj_code IS NOT NULL GROUP BY payer, adj_code
"""

ORACLE_SQL = {
    "unremitted_claims": UNREMITTED_CLAIMS_SQL,
    "claim_payment_reconciliation": CLAIM_PAYMENT_RECONCILIATION_SQL,
    "adjustment_reason_summary": ADJUSTMENT_REASON_SUMMARY_SQL,
}


def remit_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from service to remitted payment per payer."""
    return remit.remit_payment_lag(claims_typed(read_table(spark, data_dir, "claims")), _msgs(spark, data_dir))


def _remit_payment_lag_sql() -> str:
    from carebook.plans.claims import CLAIMS_TYPED_SQL

    return f"""
WITH typed AS ({CLAIMS_TYPED_SQL}), m AS (
  SELECT msg_id, payer, TRY_CAST(json_extract_string(body, '$.claim_id') AS BIGINT) AS claim_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.paid_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(json_extract_string(body, '$.paid_date'), '%Y-%m-%d') AS DATE) END AS paid_date
  FROM {_PARSED}
), d AS (SELECT m.payer, m.paid_date - t.date_of_service AS days FROM m JOIN typed t USING (claim_id)
         WHERE m.paid_date IS NOT NULL AND t.date_of_service IS NOT NULL)
SELECT payer, count(*) AS remittances, avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days,
       min(days) AS min_days, max(days) AS max_days
FROM d GROUP BY payer
"""


ORACLE_SQL["remit_payment_lag"] = _remit_payment_lag_sql()


def payer_denial_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly denial share of remitted lines per payer, with three-month moving averages."""
    return remit.payer_denial_rate_trend(_msgs(spark, data_dir))


def claim_payment_lag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing-to-first-payment and filing-to-full-payment lags per service month and carrier."""
    return remit.claim_payment_lag_cohorts(claims_typed(read_table(spark, data_dir, "claims")), _msgs(spark, data_dir))


PAYER_DENIAL_RATE_TREND_SQL = f"""
WITH m AS (
  SELECT msg_id, payer, CAST(date_trunc('month', received_at) AS DATE) AS month, body FROM remit_messages
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), l AS (
  SELECT m.payer, m.month,
         len(list_filter(json_extract_string(u.l, '$.adjustments[*].code'),
                         lambda c: split_part(trim(c), '-', -1) IN {tuple(remit.DENIAL_REASON_CODES)})) > 0 AS denied
  FROM m, LATERAL (SELECT unnest(json_extract(m.body, '$.lines[*]')) AS l) u
), d AS (SELECT payer, month, count(*) AS lines, count_if(denied) AS denied_lines FROM l GROUP BY payer, month)
SELECT payer, month, lines, denied_lines, denied_lines / lines AS denial_rate,
       avg(denied_lines / lines) OVER w AS denial_rate_ma3,
       sum(denied_lines) OVER w / sum(lines) OVER w AS denial_rate_3m
FROM d
WINDOW w AS (PARTITION BY payer ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def _claim_payment_lag_cohorts_sql() -> str:
    from carebook.plans.claims import CLAIMS_TYPED_SQL

    return f"""
WITH typed AS ({CLAIMS_TYPED_SQL}), paid AS (SELECT msg_id, sum(paid) AS paid_total FROM {_LINES} GROUP BY msg_id),
m AS (
  SELECT TRY_CAST(json_extract_string(p.body, '$.claim_id') AS BIGINT) AS claim_id,
         CASE WHEN regexp_full_match(json_extract_string(p.body, '$.paid_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(json_extract_string(p.body, '$.paid_date'), '%Y-%m-%d') AS DATE) END AS paid_date
  FROM {_PARSED} p JOIN paid USING (msg_id) WHERE paid.paid_total > 0
), f AS (SELECT claim_id, min(paid_date) AS first_paid_date FROM m WHERE claim_id IS NOT NULL GROUP BY claim_id),
c AS (
  SELECT CAST(date_trunc('month', t.date_of_service) AS DATE) AS service_month,
         upper(trim(t.primary_insurance_carrier_name)) AS carrier,
         t.primary_first_filed_date IS NOT NULL AS filed,
         f.first_paid_date - t.primary_first_filed_date AS to_first,
         t.date_paid_in_full - t.primary_first_filed_date AS to_full
  FROM typed t LEFT JOIN f USING (claim_id))
SELECT service_month, carrier, count(*) AS claims, count_if(filed) AS filed_claims,
       count(to_first) AS first_paid_claims, avg(to_first) AS avg_days_to_first_payment,
       quantile_cont(to_first, 0.5) AS median_days_to_first_payment,
       count(to_full) AS paid_in_full_claims, avg(to_full) AS avg_days_to_full_payment,
       quantile_cont(to_full, 0.5) AS median_days_to_full_payment,
       count(to_full) / count(*) AS paid_in_full_share
FROM c GROUP BY service_month, carrier
"""


ORACLE_SQL["payer_denial_rate_trend"] = PAYER_DENIAL_RATE_TREND_SQL
ORACLE_SQL["claim_payment_lag_cohorts"] = _claim_payment_lag_cohorts_sql()


REMIT_FLATTEN_SQL = f"""
WITH l AS (
  SELECT m.msg_id, TRY_CAST(json_extract_string(m.body, '$.claim_id') AS BIGINT) AS claim_id,
         json_extract_string(m.body, '$.payer') AS payer, u.pos - 1 AS line_pos,
         TRY_CAST(json_extract_string(u.l, '$.line') AS INTEGER) AS line, json_extract_string(u.l, '$.cpt') AS cpt,
         TRY_CAST(json_extract_string(u.l, '$.paid') AS DOUBLE) AS paid, json_extract(u.l, '$.adjustments[*]') AS adjs
  FROM {_PARSED} m,
       LATERAL (SELECT unnest(json_extract(m.body, '$.lines[*]')) AS l,
                       generate_subscripts(json_extract(m.body, '$.lines[*]'), 1) AS pos) u
)
SELECT msg_id, claim_id, payer, line_pos, line, cpt, paid,
       CASE WHEN len(adjs) > 0 THEN a.pos - 1 END AS adj_pos,
       json_extract_string(a.adj, '$.code') AS adj_code,
       TRY_CAST(json_extract_string(a.adj, '$.amount') AS DOUBLE) AS adj_amount
FROM l LEFT JOIN LATERAL (
  SELECT unnest(CASE WHEN len(l.adjs) > 0 THEN l.adjs ELSE [NULL::JSON] END) AS adj,
         generate_subscripts(CASE WHEN len(l.adjs) > 0 THEN l.adjs ELSE [NULL::JSON] END, 1) AS pos
) a ON true
"""

ORACLE_SQL["remit_flatten"] = REMIT_FLATTEN_SQL


REMIT_ADJUSTMENT_CODES_SQL = f"""
WITH m AS (
  SELECT msg_id, coalesce(json_extract(body, '$.lines[*].adjustments[*]'), []::JSON[]) AS adjs FROM {_PARSED}
), c AS (
  SELECT msg_id, adjs, list_transform(adjs, lambda a: json_extract_string(a, '$.code')) AS all_codes FROM m
), d AS (
  SELECT *, CASE WHEN list_count(all_codes) < len(all_codes)
                 THEN list_append(list_sort(list_distinct(all_codes)), NULL)
                 ELSE list_sort(list_distinct(all_codes)) END AS distinct_codes
  FROM c
)
SELECT msg_id, all_codes, distinct_codes, len(all_codes) AS adjustments,
       list_filter(distinct_codes, lambda x: coalesce(starts_with(x, 'CO-'), false)) AS co_codes,
       coalesce(list_sum(list_transform(
         list_filter(adjs, lambda a: coalesce(starts_with(json_extract_string(a, '$.code'), 'CO-'), false)),
         lambda a: coalesce(TRY_CAST(json_extract_string(a, '$.amount') AS DOUBLE), 0.0))), 0.0) AS co_amount,
       coalesce(list_bool_or(list_transform(all_codes, lambda x: coalesce(starts_with(x, 'PR-'), false))), false)
         AS has_pr
FROM d
"""

ORACLE_SQL["remit_adjustment_codes"] = REMIT_ADJUSTMENT_CODES_SQL


REMIT_PARSE_SQL = f"""
WITH p AS (SELECT msg_id, sum(paid) AS paid_total FROM {_LINES} GROUP BY msg_id),
m AS (
  SELECT msg_id, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
  FROM remit_messages
)
SELECT m.msg_id, m.received_at, m.parsed,
       CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.claim_id') AS BIGINT) END AS claim_id,
       CASE WHEN parsed THEN json_extract_string(body, '$.check_no') END AS check_no,
       CASE WHEN parsed THEN json_extract_string(body, '$.payer') END AS payer,
       CASE WHEN parsed AND regexp_full_match(json_extract_string(body, '$.paid_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(json_extract_string(body, '$.paid_date'), '%Y-%m-%d') AS DATE) END AS paid_date,
       CASE WHEN parsed AND json_type(body, '$.remark_codes') = 'ARRAY'
            THEN json_extract_string(body, '$.remark_codes[*]') END AS remark_codes,
       CASE WHEN parsed AND json_type(body, '$.lines') = 'ARRAY' THEN json_array_length(body, '$.lines') END
         AS line_count,
       CASE WHEN parsed THEN p.paid_total END AS paid_total
FROM m LEFT JOIN p USING (msg_id)
"""

ORACLE_SQL["remit_parse"] = REMIT_PARSE_SQL
