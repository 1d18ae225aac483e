"""Payer remittances: parse, flatten, validate and reconcile.

Parsing stays in the JVM: one strict ``from_json`` call decides whether a body is a
syntactically valid JSON object and reads every leaf as text, so that a quoted amount
still yields its value while anything else becomes null.
Only the field-type validation, which needs the JSON type of each value,
runs in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carebook.functions.dates import parse_iso_date
from carebook.functions.numbers import parse_plain_decimal
from carebook.shipping import ship_by_value

# Every field any message carries, leaves read as text (the merged schema).
REMIT_TEXT_SCHEMA = (
    "claim_id string, check_no string, payer string, paid_date string, "
    "lines array<struct<line: string, cpt: string, paid: string, "
    "adjustments: array<struct<code: string, amount: string>>>>, "
    "remark_codes array<string>"
)
# Expected top-level fields of a remittance, in sorted order.
EXPECTED_FIELDS = ("check_no", "claim_id", "lines", "paid_date", "payer")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_body(fields: str = REMIT_TEXT_SCHEMA) -> tuple[Column, Column]:
    """Whether ``body`` is exactly one valid JSON object, and its fields.

    The parser stops after the first value, so the body is read as the middle one of three items of a
    list inside a larger object: anything beside it then spoils the list.  The outer items hold a digest
    of the body, which no body can hold itself to pass for the list.  Of repeated keys the last one counts.
    """
    digest = F.md5("body")
    mark = F.concat(F.lit('{"digest":"'), digest, F.lit('"}'))
    wrapped = F.concat(F.lit('{"list":['), mark, F.lit(","), F.col("body"), F.lit(","), mark, F.lit("]}"))
    items = F.from_json(wrapped, f"list array<struct<{fields}, digest string>>", _STRICT)["list"]
    body = F.get(items, F.lit(1))
    valid = (F.size(items) == 3) & body.isNotNull() & (F.get(items, F.lit(0))["digest"] == digest) & (
        F.get(items, F.lit(2))["digest"] == digest)
    return F.coalesce(valid, F.lit(False)), body


def _num(c: Column) -> Column:
    return parse_plain_decimal(F.trim(c))


def remit_parse(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per message; unparseable bodies keep only ``parsed = false``.
    Columns named in ``keep`` pass through unchanged."""
    parsed, j = read_body()
    paids = F.transform(F.coalesce(j["lines"], F.array()), lambda l: _num(l["paid"]))
    present = F.filter(paids, lambda x: x.isNotNull())
    total = F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x))
    return messages.select(
        "msg_id", "received_at", *keep, parsed.alias("parsed"),
        F.when(parsed, j["claim_id"].try_cast("bigint")).alias("claim_id"),
        F.when(parsed, j["check_no"]).alias("check_no"),
        F.when(parsed, j["payer"]).alias("payer"),
        F.when(parsed, parse_iso_date(j["paid_date"])).alias("paid_date"),
        F.when(parsed, j["remark_codes"]).alias("remark_codes"),
        F.when(parsed, F.size(j["lines"])).alias("line_count"),
        F.when(parsed, total).alias("paid_total"),
    ).withColumn("line_count", F.when(F.col("line_count") >= 0, F.col("line_count")))


def _parsed_bodies(messages: DataFrame) -> DataFrame:
    parsed, j = read_body()
    return messages.filter(parsed).select("msg_id", "payer", j.alias("j"))


def remit_flatten(messages: DataFrame) -> DataFrame:
    """One row per payment line and adjustment; lines without adjustments keep one row."""
    m = _parsed_bodies(messages)
    lines = m.select(
        "msg_id", F.col("j.claim_id").try_cast("bigint").alias("claim_id"), F.col("j.payer").alias("payer"),
        F.posexplode(F.col("j.lines")).alias("line_pos", "l"),
    )
    adj = lines.select(
        "msg_id", "claim_id", "payer", "line_pos",
        F.col("l.line").try_cast("int").alias("line"), F.col("l.cpt").alias("cpt"), _num(F.col("l.paid")).alias("paid"),
        F.posexplode_outer(F.col("l.adjustments")).alias("adj_pos", "a"),
    )
    return adj.select(
        "msg_id", "claim_id", "payer", "line_pos", "line", "cpt", "paid", "adj_pos",
        F.col("a.code").alias("adj_code"), _num(F.col("a.amount")).alias("adj_amount"),
    )


def remit_lines(messages: DataFrame) -> DataFrame:
    """One row per payment line of a parsed message: ``msg_id, claim_id, line_pos, paid``."""
    m = _parsed_bodies(messages)
    return m.select(
        "msg_id", F.col("j.claim_id").try_cast("bigint").alias("claim_id"),
        F.posexplode(F.col("j.lines")).alias("line_pos", "l"),
    ).select("msg_id", "claim_id", "line_pos", _num(F.col("l.paid")).alias("paid"))


def adjustment_reason_summary(flat: DataFrame) -> DataFrame:
    """Adjustment lines, messages and amounts per payer and reason code."""
    rows = flat.filter(F.col("adj_code").isNotNull())
    return rows.groupBy("payer", "adj_code").agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.count_distinct("msg_id").alias("messages"),
        F.coalesce(F.sum("adj_amount"), F.lit(0.0)).alias("amount"),
    ).select("payer", "adj_code", F.substring_index("adj_code", "-", 1).alias("group_code"),
             "adjustments", "messages", "amount")


def remit_adjustment_codes(messages: DataFrame) -> DataFrame:
    """Adjustment codes of each parsed message as arrays, with CO totals."""
    m = _parsed_bodies(messages)
    lines = F.coalesce(F.col("j.lines"), F.array())
    adjs = F.flatten(F.transform(lines, lambda l: F.coalesce(l["adjustments"], F.array())))
    codes = F.transform(adjs, lambda a: a["code"])
    co = F.filter(adjs, lambda a: F.coalesce(F.startswith(a["code"], F.lit("CO-")), F.lit(False)))
    co_amount = F.aggregate(F.transform(co, lambda a: F.coalesce(_num(a["amount"]), F.lit(0.0))), F.lit(0.0),
                            lambda acc, x: acc + x)
    out = m.select("msg_id", codes.alias("all_codes"), co_amount.alias("co_amount"))
    distinct = F.array_sort(F.array_distinct("all_codes"))
    return out.select(
        "msg_id", "all_codes", distinct.alias("distinct_codes"), F.size("all_codes").alias("adjustments"),
        F.filter(distinct, lambda x: F.coalesce(F.startswith(x, F.lit("CO-")), F.lit(False))).alias("co_codes"),
        "co_amount",
        F.exists("all_codes", lambda x: F.coalesce(F.startswith(x, F.lit("PR-")), F.lit(False))).alias("has_pr"),
    )


def earliest_copy(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``msg_id``: the given columns of the earliest received copy.

    Meant for rows already reduced to a few small columns per message, so a
    redelivered message is counted once without shuffling its body text.
    """
    best = rows.groupBy("msg_id").agg(F.min(F.struct("received_at", *cols)).alias("_m"))
    return best.select("msg_id", "_m.*")


def remit_per_claim(messages: DataFrame) -> DataFrame:
    """Per claim id: distinct parsed messages, line count, paid sum, min, max and null presence.

    Each body is summarised where it is read (its lines reduced with array functions),
    copies of a message are resolved on that summary, and one aggregation per claim
    follows: no body text is shuffled and no line is exploded.  The line columns are null
    for a claim whose messages carry no lines.
    """
    readable, j = read_body()
    paids = F.transform(F.coalesce(j["lines"], F.array()), lambda l: _num(l["paid"]))
    present = F.filter(paids, lambda x: x.isNotNull())
    per_msg = messages.select(
        "msg_id", "received_at", "payer", readable.alias("parsed"),
        F.when(readable, j["claim_id"].try_cast("bigint")).alias("claim_id"),
        F.size(paids).alias("lines"),
        F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)).alias("paid"),
        F.array_min(present).alias("lo"), F.array_max(present).alias("hi"),
        (F.size(paids) - F.size(present)).alias("nulls"),
    )
    unique = earliest_copy(per_msg, ["payer", "parsed", "claim_id", "lines", "paid", "lo", "hi", "nulls"])
    per = unique.filter(F.col("parsed") & F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("remit_messages"), F.sum("lines").alias("_lines"), F.sum("paid").alias("_paid"),
        F.min("lo").alias("_lo"), F.max("hi").alias("_hi"), F.sum("nulls").alias("_nulls"),
    )
    has = F.col("_lines") > 0
    return per.select(
        "claim_id", "remit_messages", F.when(has, F.col("_lines")).alias("remit_lines"),
        F.when(has, F.col("_paid")).alias("remitted"), F.when(has, F.col("_lo")).alias("min_paid"),
        F.when(has, F.col("_hi")).alias("max_paid"), F.when(has, F.col("_nulls")).alias("null_paid"),
    )


def charge_vs_remit_lines(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """``charge > ALL`` and ``charge > ANY`` of remitted line payments, three-valued."""
    per = remit_per_claim(messages)
    j = typed.select("claim_id", "charge").join(per, "claim_id", "left")
    n = F.coalesce(F.col("remit_lines"), F.lit(0)).cast("long")
    has_null = F.coalesce(F.col("null_paid"), F.lit(0)) > 0
    charge = F.col("charge")
    above_all = (
        F.when(n == 0, True)
        .when(charge.isNotNull() & F.col("max_paid").isNotNull() & (charge <= F.col("max_paid")), False)
        .when(charge.isNull() | has_null, None)
        .otherwise(True)
    )
    above_any = (
        F.when(n == 0, False)
        .when(charge.isNotNull() & F.col("min_paid").isNotNull() & (charge > F.col("min_paid")), True)
        .when(charge.isNull() | has_null, None)
        .otherwise(False)
    )
    return j.select("claim_id", "charge", n.alias("remit_lines"), above_all.alias("above_all"),
                    above_any.alias("above_any"))


def claim_payment_reconciliation(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """Recorded against remitted payments per claim, with a status."""
    per = remit_per_claim(messages)
    j = typed.select("claim_id", F.col("total_payments_amount").alias("recorded")).join(per, "claim_id", "left")
    msgs = F.coalesce(F.col("remit_messages"), F.lit(0)).cast("long")
    remitted = F.when(msgs > 0, F.col("remitted"))
    diff = F.col("recorded") - remitted
    status = (
        F.when(msgs == 0, "no_remit")
        .when(F.abs(diff) <= 0.01, "match")
        .when(F.col("recorded").isNull() | remitted.isNull(), "unknown")
        .otherwise("mismatch")
    )
    return j.select("claim_id", "recorded", remitted.alias("remitted"), msgs.alias("remit_messages"),
                    diff.alias("difference"), status.alias("status"))


def unremitted_claims(claims: DataFrame, messages: DataFrame) -> DataFrame:
    """Claim lines that no readable remittance covers (anti join)."""
    covered = remit_parse(messages).filter("parsed").select("claim_id").filter(F.col("claim_id").isNotNull())
    return claims.join(covered, "claim_id", "left_anti").select(
        "claim_id", "account_no", "date_of_service", F.col("date_paid_in_full").isNull().alias("is_open")
    )


def remit_bad_records(messages: DataFrame, mode: str = "permissive") -> DataFrame:
    """Bodies read as JSON records, keeping, dropping or failing on malformed ones.

    ``permissive`` keeps every message and puts a malformed body in
    ``corrupt_record``; ``drop`` keeps only well-formed ones; ``fail`` raises
    naming the first malformed message found (one tiny lookup job).
    """
    parsed, j = read_body("claim_id string, check_no string, payer string, paid_date string")
    out = messages.select(
        "msg_id",
        F.when(parsed, j["claim_id"].try_cast("bigint")).alias("claim_id"),
        F.when(parsed, j["check_no"]).alias("check_no"),
        F.when(parsed, j["payer"]).alias("payer"),
        F.when(parsed, j["paid_date"]).alias("paid_date"),
        F.when(~parsed, F.col("body")).alias("corrupt_record"),
    )
    mode = mode.lower()
    if mode == "permissive":
        return out
    clean = out.filter(F.col("corrupt_record").isNull())
    if mode in ("drop", "dropmalformed"):
        return clean
    if mode in ("fail", "failfast"):
        bad = out.filter(F.col("corrupt_record").isNotNull()).select("msg_id").limit(1).collect()
        if bad:
            raise ValueError(f"malformed remittance body in message {bad[0]['msg_id']}")
        return clean
    raise ValueError(f"unknown mode {mode!r}")


# ---------------------------------------------------------------- schema validation

_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _reject_constant(name: str):
    raise ValueError(name)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_day(v) -> bool:
    if not isinstance(v, str) or not _ISO.fullmatch(v):
        return False
    try:
        dt.date.fromisoformat(v)
    except ValueError:
        return False
    return True


def _line_ok(x) -> bool:
    return (
        isinstance(x, dict)
        and _is_int(x.get("line")) and isinstance(x.get("cpt"), str)
        and _is_number(x.get("paid")) and isinstance(x.get("adjustments"), list)
    )


_FIELD_CHECKS = {
    "claim_id": _is_int,
    "check_no": lambda v: isinstance(v, str),
    "payer": lambda v: isinstance(v, str),
    "paid_date": _is_day,
    "lines": lambda v: isinstance(v, list) and all(_line_ok(x) for x in v),
}


def validate_body(body: str | None) -> tuple[bool, list | None, list | None, list | None]:
    """``(is_json, missing, extra, mistyped)`` of one remittance body."""
    if body is None:
        return False, None, None, None
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return False, None, None, None
    if not isinstance(doc, dict):
        return False, None, None, None
    missing = sorted(f for f in EXPECTED_FIELDS if f not in doc)
    extra = sorted(k for k in doc if k not in _FIELD_CHECKS)
    mistyped = sorted(f for f, ok in _FIELD_CHECKS.items() if f in doc and not ok(doc[f]))
    return True, missing, extra, mistyped


_VALIDATION_TYPE = T.StructType([
    T.StructField("is_json", T.BooleanType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("extra", T.ArrayType(T.StringType())),
    T.StructField("mistyped", T.ArrayType(T.StringType())),
])


@F.pandas_udf(_VALIDATION_TYPE)
def _validate(bodies: pd.Series) -> pd.DataFrame:
    rows = [validate_body(b) for b in bodies]
    return pd.DataFrame(rows, columns=["is_json", "missing", "extra", "mistyped"])


def remit_schema_validation(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Missing, extra and mistyped top-level fields of every message."""
    v = messages.select("msg_id", *keep, _validate(F.col("body")).alias("v"))
    return v.select(
        "msg_id", *keep, F.col("v.is_json").alias("is_json"), F.col("v.missing").alias("missing"),
        F.col("v.extra").alias("extra"), F.col("v.mistyped").alias("mistyped"),
        (F.col("v.is_json") & (F.size("v.missing") == 0) & (F.size("v.extra") == 0)
         & (F.size("v.mistyped") == 0)).alias("valid"),
    ).withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))


def dead_letter_reasons(validation: DataFrame) -> Column:
    """Sorted reasons a message is unusable: ``not_json``, ``bad_claim_id``, ``bad_lines``."""
    def bad(field: str) -> Column:
        return F.coalesce(F.array_contains("missing", field) | F.array_contains("mistyped", field), F.lit(False))

    return F.array_sort(F.filter(F.array(
        F.when(~F.col("is_json"), F.lit("not_json")),
        F.when(F.col("is_json") & bad("claim_id"), F.lit("bad_claim_id")),
        F.when(F.col("is_json") & bad("lines"), F.lit("bad_lines")),
    ), lambda x: x.isNotNull()))


ship_by_value(__name__)


def remit_payment_lag(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """Days from a claim's service date to the paid date of each remittance for it,
    summarised per payer: count, mean, exact median and range."""
    from carebook.functions.ordering import exact_quantiles

    parsed = remit_parse(messages.withColumnRenamed("payer", "msg_payer"), keep=["msg_payer"])
    paid = earliest_copy(parsed, ["msg_payer", "parsed", "claim_id", "paid_date"]).filter("parsed")
    lag = paid.join(typed.select("claim_id", "date_of_service"), "claim_id").select(
        F.col("msg_payer").alias("payer"), F.datediff("paid_date", "date_of_service").alias("days")
    ).filter(F.col("days").isNotNull())
    basic = lag.groupBy("payer").agg(
        F.count(F.lit(1)).alias("remittances"), F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
    )
    med = exact_quantiles(lag.withColumn("days", F.col("days").cast("double")), ["payer"], "days", [0.5], ["median_days"])
    b, m = basic.alias("b"), med.alias("m")
    return b.join(m, F.col("b.payer").eqNullSafe(F.col("m.payer")), "left").select(
        "b.payer", "b.remittances", "b.avg_days", "m.median_days", "b.min_days", "b.max_days"
    )


# Claim adjustment reason codes that deny payment for a line: claim lacks information (16),
# included in the payment for another service (97), precertification absent (197),
# service not covered by the plan (204).  Matched on the reason after the group prefix.
DENIAL_REASON_CODES = ("16", "97", "197", "204")


def payer_denial_rate_trend(messages: DataFrame, reasons: Sequence[str] = DENIAL_REASON_CODES) -> DataFrame:
    """Monthly share of remitted payment lines carrying a denial reason, per payer and month
    of arrival, with the mean of the monthly shares over the trailing three calendar months
    (``denial_rate_ma3``) and the pooled share over the same months (``denial_rate_3m``).

    Each body is reduced in place to its line and denied-line counts; copies of a message
    are then resolved on those counts, and lines are summed per payer and month with
    map-side partial aggregation.  The moving window therefore runs over one row per payer
    and month, never over a payer's raw lines.  It is a range over a month number, so a
    month without remittances is not skipped over.
    """
    reason_set = F.array(*[F.lit(r) for r in reasons])

    def denied(line: Column) -> Column:
        return F.exists(
            F.coalesce(line["adjustments"], F.array()),
            lambda a: F.coalesce(F.array_contains(reason_set, F.substring_index(F.trim(a["code"]), "-", -1)),
                                 F.lit(False)),
        )

    readable, j = read_body()
    lines = F.coalesce(j["lines"], F.array())
    per_msg = messages.select(
        "msg_id", "received_at", "payer", readable.alias("parsed"),
        F.size(lines).alias("lines"), F.size(F.filter(lines, denied)).alias("denied_lines"),
    )
    unique = earliest_copy(per_msg, ["payer", "parsed", "lines", "denied_lines"]).filter("parsed")
    monthly = unique.groupBy("payer", F.trunc(F.col("received_at").cast("date"), "month").alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("denied_lines").alias("denied_lines"),
    ).filter(F.col("lines") > 0).withColumn("denial_rate", F.col("denied_lines") / F.col("lines"))
    month_no = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("payer").orderBy(month_no).rangeBetween(-2, 0)
    return monthly.select(
        "payer", "month", "lines", "denied_lines", "denial_rate",
        F.avg("denial_rate").over(w).alias("denial_rate_ma3"),
        (F.sum("denied_lines").over(w) / F.sum("lines").over(w)).alias("denial_rate_3m"),
    )


def claim_payment_lag_cohorts(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """Days from a claim's first filing to its first remitted payment and to payment in full,
    per service-month cohort and primary carrier: counts, means and exact medians.

    The first payment is the earliest ``paid_date`` of a readable remittance for the claim
    that pays more than zero.  Bodies are parsed before copies of a message are resolved, so
    no body text is shuffled; remittances are reduced to one row per claim before the join,
    and both lags are stacked into one column so one distributed exact-quantile pass serves
    both medians.
    """
    from carebook.functions.dates import whole_days
    from carebook.functions.ordering import exact_quantiles
    from carebook.operators.claims import carrier_key

    parsed = earliest_copy(remit_parse(messages.withColumnRenamed("payer", "msg_payer"), keep=["msg_payer"]),
                           ["msg_payer", "parsed", "claim_id", "paid_date", "paid_total"]).filter(
        F.col("parsed") & F.col("claim_id").isNotNull() & (F.col("paid_total") > 0)
    )
    first_paid = parsed.groupBy("claim_id").agg(F.min("paid_date").alias("first_paid_date"))
    claims = typed.select(
        "claim_id", F.trunc("date_of_service", "month").alias("service_month"), carrier_key().alias("carrier"),
        "primary_first_filed_date", "date_paid_in_full",
    ).join(first_paid, "claim_id", "left").select(
        "service_month", "carrier", F.col("primary_first_filed_date").isNotNull().alias("_filed"),
        whole_days("first_paid_date", "primary_first_filed_date").alias("_to_first"),
        whole_days("date_paid_in_full", "primary_first_filed_date").alias("_to_full"),
    )
    keys = ["service_month", "carrier"]
    basic = claims.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("_filed").alias("filed_claims"),
        F.count("_to_first").alias("first_paid_claims"), F.avg("_to_first").alias("avg_days_to_first_payment"),
        F.count("_to_full").alias("paid_in_full_claims"), F.avg("_to_full").alias("avg_days_to_full_payment"),
    )
    stacked = claims.select(*keys, F.explode(F.array(
        F.struct(F.lit("first").alias("lag"), F.col("_to_first").cast("double").alias("days")),
        F.struct(F.lit("full").alias("lag"), F.col("_to_full").cast("double").alias("days")),
    )).alias("s")).select(*keys, "s.lag", "s.days")
    med = exact_quantiles(stacked, [*keys, "lag"], "days", [0.5], ["median"]).groupBy(*keys).agg(
        F.max(F.when(F.col("lag") == "first", F.col("median"))).alias("median_days_to_first_payment"),
        F.max(F.when(F.col("lag") == "full", F.col("median"))).alias("median_days_to_full_payment"),
    )
    b, m = basic.alias("b"), med.alias("m")
    on = F.col("b.service_month").eqNullSafe(F.col("m.service_month")) & F.col("b.carrier").eqNullSafe(F.col("m.carrier"))
    return b.join(m, on, "left").select(
        "b.service_month", "b.carrier", "b.claims", "b.filed_claims",
        "b.first_paid_claims", "b.avg_days_to_first_payment", "m.median_days_to_first_payment",
        "b.paid_in_full_claims", "b.avg_days_to_full_payment", "m.median_days_to_full_payment",
        (F.col("b.paid_in_full_claims") / F.col("b.claims")).alias("paid_in_full_share"),
    )
