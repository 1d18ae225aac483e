"""Receivables from the billing export, its change feed and remittances; denials and what followed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import month_key
from carebook.functions.numbers import sum_or_zero
from carebook.functions.ordering import exact_quantiles
from carebook.operators.cdc import DELETE, latest_per_claim, winning_events
from carebook.operators.claims import carrier_key
from carebook.operators.remit import DENIAL_REASON_CODES, _num, earliest_copy, read_body, remit_parse

#: Columns whose latest change replaces the exported value.
CHANGED = ("total_payments_amount", "due_from_patient", "due_from_insurance", "date_paid_in_full")


def checked_claims(typed: DataFrame, events: DataFrame) -> DataFrame:
    """Exported claims with the latest changes applied, ``reasons`` why a row is unusable, and ``is_valid``.

    Claims that the feed deleted are left out.  Claims found only in the feed are not valid.
    """
    changes = latest_per_claim(events).select(
        F.col("claim_id").alias("_changed_id"), "op", *[F.col(c).alias(f"_{c}") for c in CHANGED])
    both = typed.join(changes, F.col("claim_id") == F.col("_changed_id"), "full").where(F.coalesce(F.col("op") != DELETE, F.lit(True)))
    only_fed = F.col("claim_id").isNull() & F.col("_changed_id").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(only_fed, "not_exported"),
        F.when(~only_fed & F.col("date_of_service").isNull(), "no_date_of_service"),
        F.when(~only_fed & F.col("charge").isNull(), "no_charge")))
    current = {c: F.when(F.col("_changed_id").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in CHANGED}
    current["claim_id"] = F.coalesce("claim_id", "_changed_id")
    return both.withColumn("reasons", reasons).select(
        *[current.get(c, F.col(c)).alias(c) for c in typed.columns], "reasons", (F.size("reasons") == 0).alias("is_valid"))


def checked_remittances(messages: DataFrame) -> DataFrame:
    """Parsed remittances with ``reasons`` why a message is unusable, and ``is_valid``."""
    reasons = F.array_compact(F.array(
        F.when(~F.col("parsed"), "not_json"), F.when(F.col("parsed") & F.col("claim_id").isNull(), "no_claim_id")))
    return remit_parse(messages).withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def receivables(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Claims, charges, payments and open balances per carrier and month of service."""
    remitted = remittances.groupBy("claim_id").agg(F.sum("paid_total").alias("remitted"))
    is_open = F.col("date_paid_in_full").isNull()
    balance = F.coalesce("due_from_patient", F.lit(0.0)) + F.coalesce("due_from_insurance", F.lit(0.0))
    return claims.join(remitted, "claim_id", "left").groupBy(
        carrier_key().alias("carrier"), month_key("date_of_service").alias("month")).agg(
        F.count("*").alias("claims"), sum_or_zero("charge").alias("charge"), sum_or_zero("total_payments_amount").alias("paid"),
        sum_or_zero("remitted").alias("remitted"), F.count_if(is_open).alias("open_claims"),
        sum_or_zero(F.when(is_open, balance)).alias("open_balance"))


def _denying(line: Column) -> Column:
    """Denial codes of a payment line; the reason follows a code's first hyphen."""
    codes = F.transform(F.coalesce(line["adjustments"], F.array()), lambda a: a["code"])
    return F.filter(codes, lambda code: F.regexp_extract(code, "(?s)^[^-]*-(.*)$", 1).isin(*DENIAL_REASON_CODES))


def denial_followup(typed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every claim with a denied payment line, what was paid after its first denial, and what is still open.

    Each body is reduced where it is read to its denied lines and the sum paid on the others, and copies
    of a message are resolved on that.  Only messages received after the first denial count as payments.
    """
    readable, body = read_body()
    lines = F.coalesce(body["lines"], F.array())
    paid = F.filter(F.transform(F.filter(lines, lambda x: F.size(_denying(x)) == 0), lambda x: _num(x["paid"])), lambda x: x > 0)
    per_message = messages.where(readable).select(
        "msg_id", "received_at", body["claim_id"].try_cast("bigint").alias("claim_id"),
        F.size(F.filter(lines, lambda x: F.size(_denying(x)) > 0)).alias("denied_lines"),
        F.array_distinct(F.flatten(F.transform(lines, _denying))).alias("codes"),
        F.when(F.size(paid) > 0, F.aggregate(paid, F.lit(0.0), lambda total, x: total + x)).alias("paid"))
    unique = earliest_copy(per_message, ["claim_id", "denied_lines", "codes", "paid"])
    first = unique.where("denied_lines > 0").groupBy("claim_id").agg(
        F.sum("denied_lines").alias("denied_lines"), F.min("received_at").alias("first_denied_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("denial_codes"))
    later = unique.where("paid is not null").select("claim_id", "received_at", "paid").join(
        first.select("claim_id", "first_denied_at"), "claim_id").where("received_at > first_denied_at").groupBy("claim_id").agg(
        F.sum("paid").alias("paid_later"), F.min("received_at").alias("recovered_at"))
    balance = F.coalesce("due_from_patient", F.lit(0.0)) + F.coalesce("due_from_insurance", F.lit(0.0))
    open_balance = F.when(F.col("date_paid_in_full").isNull(), balance).otherwise(0.0)
    status = F.when(F.col("recovered_at").isNotNull(), "recovered").when(F.col("open_balance") > 0, "open").otherwise("closed")
    return typed.join(first, "claim_id").join(later, "claim_id", "left").withColumn("open_balance", open_balance).select(
        "claim_id", "denied_lines", "denial_codes", "first_denied_at", F.coalesce("paid_later", F.lit(0.0)).alias("paid_later"),
        F.timestamp_diff("DAY", "first_denied_at", "recovered_at").cast("int").alias("recovery_days"), "open_balance",
        status.alias("status"))


def payer_underpayments(typed: DataFrame) -> DataFrame:
    """Settled claims that paid less than the insurance was expected to pay, per carrier and procedure."""
    paid, expected = F.coalesce("total_payments_amount", F.lit(0.0)), F.col("insurance_expected")
    rows = typed.where("date_paid_in_full is not null and insurance_expected is not null").select(
        carrier_key().alias("carrier"), "cpt_code", paid.alias("paid"), expected.alias("expected"),
        F.when(expected - paid > 0.005, expected - paid).alias("short"), F.when(expected != 0, paid / expected).alias("ratio"))
    keys = ["carrier", "cpt_code"]
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("claims"), F.count("short").alias("underpaid_claims"), F.sum("expected").alias("expected"),
        F.sum("paid").alias("paid"), sum_or_zero("short").alias("shortfall"))
    typical = exact_quantiles(rows, keys, "ratio", [0.5], ["typical_ratio"]).toDF("_carrier", "_code", "_n", "typical_ratio")
    same = F.col("carrier").eqNullSafe(F.col("_carrier")) & F.col("cpt_code").eqNullSafe(F.col("_code"))
    return sums.join(typical, same, "left").drop("_carrier", "_code", "_n")


def receivables_rollforward(typed: DataFrame, events: DataFrame) -> DataFrame:
    """How each carrier's receivables went from one month's end to the next, from the claim change feed.

    A claim's state at a month's end is its latest version until then.  Only months in which a claim changed
    give a row each; opening and closing balances are running sums of these changes, so quiet months and
    months with many open claims cost nothing.
    """
    month = F.trunc(F.col("changed_at").cast("date"), "month")
    monthly = winning_events(events.withColumn("month", month), ["claim_id", "month"])
    by_month = Window.partitionBy("claim_id").orderBy("month")
    latest = monthly.withColumn("_w", F.max("_w").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    balance = F.when(F.col("_w.date_paid_in_full").isNotNull(), 0.0).otherwise(
        F.coalesce("_w.due_from_patient", F.lit(0.0)) + F.coalesce("_w.due_from_insurance", F.lit(0.0)))
    states = latest.select("claim_id", "month", F.struct((F.col("_w.op") != DELETE).alias("exists"), balance.alias("balance")).alias("now"))
    states = states.withColumn("before", F.lag("now").over(by_month))
    had, has = F.coalesce("before.exists", F.lit(False)), F.col("now.exists")
    change = F.col("now.balance") - F.col("before.balance")
    carriers = typed.select("claim_id", carrier_key().alias("carrier"))
    moves = states.join(carriers, "claim_id", "left").groupBy("carrier", "month").agg(
        sum_or_zero(F.when(has & ~had, F.col("now.balance"))).alias("new_balance"),
        sum_or_zero(F.when(has & had & (change > 0), change)).alias("increases"),
        sum_or_zero(F.when(has & had & (change < 0), -change)).alias("decreases"),
        sum_or_zero(F.when(~has & had, F.col("before.balance"))).alias("removed_balance"),
        F.sum(has.cast("long") - had.cast("long")).alias("_claims"))

    # every carrier gets every month of the feed
    ends = events.agg(F.min(month), F.max(month)).first()
    every = F.explode(F.sequence(F.lit(ends[0]), F.lit(ends[1]), F.expr("interval 1 month")).cast("array<date>"))
    grid = moves.select("carrier").distinct().select("carrier", every.alias("month"))
    g, m = grid.alias("g"), moves.alias("m")
    filled = g.join(m, F.col("g.carrier").eqNullSafe(F.col("m.carrier")) & (F.col("g.month") == F.col("m.month")), "left").select(
        "g.*", *[F.coalesce(f"m.{c}", F.lit(0.0)).alias(c) for c in ("new_balance", "increases", "decreases", "removed_balance")],
        F.coalesce("_claims", F.lit(0)).alias("_claims"))
    running = Window.partitionBy("carrier").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("new_balance") + F.col("increases") - F.col("decreases") - F.col("removed_balance")
    return filled.withColumn("closing_balance", F.sum(net).over(running)).select(
        "carrier", month_key("month").alias("month"), (F.col("closing_balance") - net).alias("opening_balance"), "new_balance",
        "increases", "decreases", "removed_balance", "closing_balance", F.sum("_claims").over(running).alias("closing_claims"))


def patient_statements(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """One statement per account with something left for the patient to pay; its lines are in order of service."""
    unpaid = typed.where(F.col("date_paid_in_full").isNull())
    late = F.col("date_of_service").isNull().alias("late")  # undated lines come last
    line = F.when(F.col("due_from_patient") > 0, F.struct(
        late, "date_of_service", "claim_id", "cpt_code", "charge", F.col("total_payments_amount").alias("paid"),
        F.col("due_from_patient").alias("due")))
    fields = ("claim_id", "date_of_service", "cpt_code", "charge", "paid", "due")
    return unpaid.withColumn("line", line).groupBy("account_no").agg(
        F.transform(F.sort_array(F.collect_list("line")), lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("lines"),
        F.sum("line.due").alias("amount_due"),
        F.datediff(F.lit(as_of), F.min("line.date_of_service")).alias("oldest_days"),
        sum_or_zero("due_from_insurance").alias("insurance_pending")).where(F.size("lines") > 0)
