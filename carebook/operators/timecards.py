"""Timecard reporting, cleanup and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.dates import month_key, ntz_micros
from carebook.functions.numbers import safe_div, sum_or_zero
from carebook.functions.ordering import group_positions
from carebook.functions.text import exclude_codes, full_name, strip_ws
from carebook.operators.workforce import EXCLUDED_PAY_CODES, STAFF, effective_hours

TIMECARD_COLUMNS = [
    "entry_id", "staff_first_name", "staff_last_name", "pay_period_start", "work_date",
    "location_id", "pay_code", "schedule_hours", "hours_rounded", "loaded_at", "memo",
]

# Pay-code families for the monthly pivot, keyed by upper(trim(pay_code)).
PAY_CODE_FAMILIES = {
    "REGULAR": "regular",
    "CALL": "call",
    "CALLBACK": "callback",
    "CALL BACK": "callback",
    "PTO": "pto",
    "OVERTIME": "overtime",
}
FAMILY_ORDER = ["regular", "call", "callback", "pto", "overtime", "other"]

# Canonical spellings applied by the code cleanup, keyed by upper(trim(pay_code)).
CANONICAL_PAY_CODES = {
    "CALL": "CALL",
    "CALLBACK": "Callback",
    "CALL BACK": "Callback",
    "BONUS": "Bonus",
    "EXPENSES": "Expenses",
    "REGULAR": "Regular",
    "PTO": "PTO",
    "OVERTIME": "Overtime",
    "TRAINING": "Training",
}


def _norm_code(c: str = "pay_code") -> Column:
    return F.upper(F.trim(F.col(c)))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


# Remaining columns that make the order of an entry's loads total.
_TIE_BREAK = ("staff_first_name", "staff_last_name", "pay_period_start", "work_date", "memo")


def latest_load() -> Column:
    """A struct whose minimum over an entry's loads holds the latest load as ``_row``.

    Greater values are negated and null placement is fixed by a flag for each key; ties are
    broken by a total order over the values.
    """
    def greatest_first(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"_n_{c}"), (-F.col(c)).alias(f"_k_{c}")]

    def smallest_first(c: str) -> list[Column]:
        return [F.col(c).isNotNull().alias(f"_n_{c}"), F.col(c).alias(f"_k_{c}")]

    micros = ntz_micros("loaded_at")
    key = [
        F.col("loaded_at").isNull().alias("_n_loaded"), (-micros).alias("_k_loaded"),
        *greatest_first("hours_rounded"), *greatest_first("schedule_hours"),
        *smallest_first("pay_code"), *smallest_first("location_id"),
        *[x for c in _TIE_BREAK for x in smallest_first(c)],
    ]
    return F.struct(*key, F.struct(*TIMECARD_COLUMNS).alias("_row"))


def timecard_current(timecards: DataFrame) -> DataFrame:
    """Latest load of each entry; ties broken by a total order over the values.

    ``min`` aggregates map-side, so an entry with very many copies never lands whole in one task.
    """
    best = timecards.groupBy("entry_id").agg(F.min(latest_load()).alias("_b"))
    return best.select(*[F.col(f"_b._row.{c}").alias(c) for c in TIMECARD_COLUMNS])


def pay_code_exclusion(timecards: DataFrame, codes: Iterable[str] = EXCLUDED_PAY_CODES) -> DataFrame:
    """Rows whose pay code is not on the list (case-insensitive, untrimmed); nulls kept."""
    return exclude_codes(timecards, "pay_code", codes).select(*timecards.columns)


def pay_code_counts(timecards: DataFrame) -> DataFrame:
    """Frequency of every stored pay-code spelling and its share of all rows."""
    total = timecards.select(F.count(F.lit(1))).scalar()
    counts = timecards.groupBy("pay_code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "pay_code", _norm_code().alias("normalized"), "rows", safe_div(F.col("rows"), total).alias("share")
    )


def monthly_hours_pivot(timecards: DataFrame) -> DataFrame:
    """Hours per person-month in one column per pay-code family (null if none)."""
    keys = [*STAFF, "month"]
    rows = timecards.select(
        *STAFF, month_key("pay_period_start").alias("month"), "hours_rounded",
        F.coalesce(_lookup(PAY_CODE_FAMILIES, _norm_code()), F.lit("other")).alias("family"),
    ).filter(F.col("staff_first_name").isNotNull() & F.col("staff_last_name").isNotNull() & F.col("month").isNotNull())
    aggs = []
    for fam in FAMILY_ORDER:
        hit = F.col("family") == fam
        aggs.append(
            F.when(F.count_if(hit) > 0, F.coalesce(F.sum(F.when(hit, F.col("hours_rounded"))), F.lit(0.0))).alias(
                f"{fam}_hours"
            )
        )
    return rows.groupBy(*keys).agg(*aggs)


def staff_pay_code_list(timecards: DataFrame) -> DataFrame:
    """Distinct codes and the ordered list of all codes per person-month.

    A person-month holds at most a few dozen entries, so collecting its codes
    stays small.
    """
    keys = [*STAFF, "month"]
    rows = timecards.select(
        *STAFF, month_key("pay_period_start").alias("month"), "pay_code", "work_date", "entry_id"
    ).filter(F.col("staff_first_name").isNotNull() & F.col("staff_last_name").isNotNull() & F.col("month").isNotNull())
    coded = F.when(F.col("pay_code").isNotNull(), F.struct("pay_code", "work_date", "entry_id"))
    agg = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_set("pay_code")).alias("distinct_codes"),
        F.array_sort(F.collect_list(coded)).alias("_codes"),
        F.count(F.lit(1)).alias("entries"),
    )
    return agg.select(
        *keys, "distinct_codes",
        F.array_join(F.transform("_codes", lambda s: s["pay_code"]), ", ").alias("codes_text"),
        "entries",
    )


def canonical_code(c: str = "pay_code") -> Column:
    """Known pay codes in their canonical spelling; other codes upper-cased and trimmed."""
    return F.coalesce(_lookup(CANONICAL_PAY_CODES, _norm_code(c)), _norm_code(c))


def staff_pay_code_changes(timecards: DataFrame, watch_code: str = "Callback") -> DataFrame:
    """Per person and month worked: the canonical pay codes used, those new since the
    person's previous month worked, those dropped since then and those kept, with hours
    per code as a map and the hours of ``watch_code`` looked up in it.

    Current entry versions are summed per person, month and code first (map-side partial
    aggregation), so each person-month collects at most one element per distinct code:
    the lists and maps are bounded by the code vocabulary, not by how many entries a
    person has.  The window over a person's months then sees one row a month.
    """
    rows = timecard_current(timecards).select(
        *STAFF, month_key("pay_period_start").alias("month"), canonical_code().alias("code"), "hours_rounded",
    ).filter(F.col("staff_first_name").isNotNull() & F.col("staff_last_name").isNotNull() & F.col("month").isNotNull())
    keys = [*STAFF, "month"]
    per_code = rows.groupBy(*keys, "code").agg(F.coalesce(F.sum("hours_rounded"), F.lit(0.0)).alias("hours"))
    coded = F.col("code").isNotNull()
    months = per_code.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(coded, F.col("code")))).alias("codes"),
        F.map_from_entries(F.collect_list(F.when(coded, F.struct("code", "hours")))).alias("hours_by_code"),
    )
    by_month = Window.partitionBy(*STAFF).orderBy("month")
    prev = F.coalesce(F.col("prev_codes"), F.array().cast("array<string>"))
    return months.withColumns({"prev_month": F.lag("month").over(by_month), "prev_codes": F.lag("codes").over(by_month)}).select(
        *keys, "codes", F.col("prev_month"),
        F.array_except("codes", prev).alias("new_codes"),
        F.array_except(prev, "codes").alias("dropped_codes"),
        F.array_intersect("codes", prev).alias("kept_codes"),
        "hours_by_code",
        F.try_element_at("hours_by_code", F.lit(watch_code)).alias("watch_code_hours"),
    )


def duplicate_entry_ids(timecards: DataFrame) -> DataFrame:
    """Entry ids loaded more than once, with copies and distinct versions."""
    whole_row = F.struct(*[F.col(c) for c in timecards.columns])
    agg = timecards.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(whole_row).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return agg.filter(F.col("copies") > 1)


def facility_hours_moving_avg(timecards: DataFrame) -> DataFrame:
    """Monthly hours per location with running total and three-row moving mean.

    The window runs over monthly aggregates, a few dozen rows per location.
    """
    monthly = (
        timecards.select("location_id", month_key("pay_period_start").alias("month"), "hours_rounded")
        .filter(F.col("location_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("location_id", "month")
        .agg(sum_or_zero("hours_rounded").alias("hours"))
    )
    w = Window.partitionBy("location_id").orderBy("month")
    return monthly.select(
        "location_id", "month", "hours",
        F.avg("hours").over(w.rowsBetween(-2, 0)).alias("moving_avg_3"),
        F.sum("hours").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_hours"),
    )


def facility_hours_rollup(timecards: DataFrame, facilities: DataFrame) -> DataFrame:
    """Hours rolled up unit -> campus -> region -> total.

    Timecards are pre-aggregated per location before the join with the fixed-size
    facility dimension (broadcast), so the rollup's row expansion touches only
    one row per unit.
    """
    per_loc = timecards.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("hours_rounded").alias("_hours")
    )
    units = facilities.filter(F.col("level") == "unit").select(
        "location_id", F.col("parent_location_id").alias("campus_id")
    )
    campuses = facilities.select(
        F.col("location_id").alias("campus_id"), F.col("parent_location_id").alias("region_id")
    )
    dim = units.join(campuses, "campus_id", "left")
    rows = per_loc.join(F.broadcast(dim), "location_id")
    rolled = rows.rollup("region_id", "campus_id", "location_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_entries").cast("long").alias("entries"),
        F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("hours"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select("region_id", "campus_id", "location_id", level.alias("grouping_level"), "entries", "hours")


def staff_set_compare(timecards: DataFrame, shifts: DataFrame) -> DataFrame:
    """Names on timecards and on the schedule as sets and bags."""
    a = (
        timecards.select(full_name("staff_first_name", "staff_last_name").alias("full_name"))
        .filter(F.col("full_name").isNotNull()).groupBy("full_name").agg(F.count(F.lit(1)).alias("timecard_rows"))
    )
    b = (
        shifts.select(full_name("staff_first_name", "staff_last_name").alias("full_name"))
        .filter(F.col("full_name").isNotNull()).groupBy("full_name").agg(F.count(F.lit(1)).alias("shift_rows"))
    )
    j = a.join(b, "full_name", "full")
    in_t = F.col("timecard_rows").isNotNull()
    in_s = F.col("shift_rows").isNotNull()
    cls = F.when(in_t & in_s, "both").when(in_t, "timecards_only").otherwise("shifts_only")
    return j.select(
        "full_name", in_t.alias("in_timecards"), in_s.alias("in_shifts"), cls.alias("set_class"),
        F.coalesce("timecard_rows", F.lit(0)).cast("long").alias("timecard_rows"),
        F.coalesce("shift_rows", F.lit(0)).cast("long").alias("shift_rows"),
    )


def timecard_shift_hours_compare(timecards: DataFrame, shifts: DataFrame) -> DataFrame:
    """Worked against scheduled hours per person, location and month (full outer)."""
    keys = ["full_name", "location_id", "month"]
    worked = (
        timecards.select(full_name("staff_first_name", "staff_last_name").alias("full_name"), "location_id",
                         month_key("pay_period_start").alias("month"), "hours_rounded")
        .dropna(subset=keys).groupBy(*keys).agg(sum_or_zero("hours_rounded").alias("worked_hours"))
    )
    sched = (
        shifts.select(full_name("staff_first_name", "staff_last_name").alias("full_name"), "location_id",
                      month_key("start_date").alias("month"), "schedule_hours")
        .dropna(subset=keys).groupBy(*keys).agg(sum_or_zero("schedule_hours").alias("scheduled_hours"))
    )
    j = worked.join(sched, keys, "full")
    return j.select(*keys, "worked_hours", "scheduled_hours",
                    (F.col("worked_hours") - F.col("scheduled_hours")).alias("difference"))


def facility_case_vs_schedule(shifts: DataFrame, cases: DataFrame) -> DataFrame:
    """Scheduled shift hours against recorded case hours per facility and month."""
    sched = (
        shifts.select("location_id", month_key("start_date").alias("month"), "schedule_hours")
        .dropna(subset=["location_id", "month"]).groupBy("location_id", "month")
        .agg(sum_or_zero("schedule_hours").alias("scheduled_hours"))
    )
    case_h = (
        cases.select(F.col("facility").alias("location_id"), month_key("dos").alias("month"), "calculated_time")
        .dropna(subset=["location_id", "month"]).groupBy("location_id", "month")
        .agg(sum_or_zero("calculated_time").alias("case_hours"), F.count(F.lit(1)).alias("cases"))
    )
    j = sched.join(case_h, ["location_id", "month"], "full")
    s = F.coalesce("scheduled_hours", F.lit(0.0))
    c = F.coalesce("case_hours", F.lit(0.0))
    return j.select(
        "location_id", "month", s.alias("scheduled_hours"), c.alias("case_hours"),
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        F.when(s != 0, safe_div(c, s)).alias("utilization"),
    )


def staff_hours_rank(contribution: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of staff per location and month by hours."""
    w = Window.partitionBy("location_id", "month").orderBy(
        F.col("location_hours").desc(), F.col("staff_last_name").asc(), F.col("staff_first_name").asc()
    )
    return contribution.select(
        "location_id", "month", *STAFF, "location_hours",
        F.row_number().over(w).alias("row_number"),
        F.rank().over(w).alias("hours_rank"),
        F.dense_rank().over(w).alias("dense_hours_rank"),
    )


def month_range(first: str, last: str) -> list[str]:
    """``yyyy-MM`` keys from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def staff_month_grid(awards: DataFrame, timecards: DataFrame, first: str = "2023-01", last: str = "2024-12",
                     codes: Iterable[str] = EXCLUDED_PAY_CODES) -> DataFrame:
    """Every awarded person crossed with every month of the period, with hours.

    The month grid is a literal array exploded per person (no join), then a
    left join brings in the aggregated hours.
    """
    months = month_range(first, last)
    staff = awards.select(*STAFF).distinct()
    grid = staff.select(*STAFF, F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    hours = (
        exclude_codes(timecards, "pay_code", codes)
        .select(*STAFF, month_key("pay_period_start").alias("month"), effective_hours().alias("h"))
        .filter(F.col("month").isin(months))
        .groupBy(*STAFF, "month").agg(F.sum("h").alias("_h"))
    )
    j = grid.join(hours, [*STAFF, "month"], "left")
    return j.select(*STAFF, "month", F.coalesce("_h", F.lit(0.0)).alias("hours"))


def bonus_award_match(awards: DataFrame, timecards: DataFrame) -> DataFrame:
    """Whether each flat award's exact name has any timecard rows."""
    counts = timecards.groupBy(*STAFF).agg(F.count(F.lit(1)).alias("_n"))
    j = awards.join(counts, STAFF, "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return j.select("award_id", *STAFF, "bonus", (n > 0).alias("has_hours"), n.alias("timecard_rows"))


def staff_surrogate_keys(timecards: DataFrame) -> DataFrame:
    """Dense keys 1..n for distinct stripped names, ordered by last then first name.

    Positions come from a range-partitioned global index instead of an
    unpartitioned window, so the numbering never runs in one task.
    """
    names = (
        timecards.select(strip_ws("staff_first_name").alias("staff_first_name"),
                         strip_ws("staff_last_name").alias("staff_last_name"))
        .filter((F.length("staff_first_name") > 0) & (F.length("staff_last_name") > 0))
        .distinct()
    )
    ranked = group_positions(names, [], ["staff_last_name", "staff_first_name"])
    return ranked.select((F.col("_rank0") + 1).cast("long").alias("staff_key"), *STAFF)


def key_skew_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per location value per source, share of the source and rank.

    ``sources`` maps a source label to a one-column DataFrame of values.  The
    rank window runs over the per-value counts, one row per distinct location.
    """
    parts = None
    for label, df in sources.items():
        col = df.columns[0]
        part = df.groupBy(F.col(col).alias("location")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "source", F.lit(label)
        )
        parts = part if parts is None else parts.unionByName(part)
    w_total = Window.partitionBy("source")
    w_rank = Window.partitionBy("source").orderBy(F.col("rows").desc(), F.col("location").asc_nulls_last())
    return parts.select(
        "source", "location", "rows",
        safe_div(F.col("rows"), F.sum("rows").over(w_total)).alias("share"),
        F.row_number().over(w_rank).alias("rank"),
    )


def timecard_code_cleanup(timecards: DataFrame) -> DataFrame:
    """Normalise known pay-code spellings and delete reversal rows.

    A null ``hours_rounded`` makes the delete condition unknown, so the row stays.
    """
    canon = _lookup(CANONICAL_PAY_CODES, _norm_code())
    cleaned = timecards.withColumn("pay_code", F.coalesce(canon, F.col("pay_code")))
    keep = ~F.coalesce(F.col("hours_rounded") < 0, F.lit(False))
    return cleaned.filter(keep).select(*TIMECARD_COLUMNS)


# Validation rules of a time entry; each maps to a condition that marks a broken row.
def quarantine_rules(facilities: DataFrame) -> dict[str, Column]:
    return {
        "missing_name": F.coalesce(F.length(strip_ws("staff_first_name")) == 0, F.lit(True))
        | F.coalesce(F.length(strip_ws("staff_last_name")) == 0, F.lit(True)),
        "missing_period": F.col("pay_period_start").isNull(),
        "unknown_location": F.col("_known_location").isNull(),
        "missing_hours": F.col("hours_rounded").isNull(),
        "negative_hours": F.coalesce(F.col("hours_rounded") < 0, F.lit(False)),
        "date_outside_period": F.coalesce(
            (F.col("work_date") < F.col("pay_period_start"))
            | (F.col("work_date") > F.date_add("pay_period_start", 13)),
            F.lit(False),
        ),
    }


def timecard_quarantine(timecards: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every row with the sorted list of rules it breaks and ``is_valid``.

    The location check joins the fixed-size facility dimension by broadcast.
    """
    known = facilities.select(F.col("location_id").alias("_loc")).distinct().withColumn("_known_location", F.lit(True))
    j = timecards.join(F.broadcast(known), timecards.location_id == F.col("_loc"), "left")
    rules = quarantine_rules(facilities)
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull())
    )
    return j.select(*timecards.columns, reasons.alias("reasons")).withColumn(
        "is_valid", F.size("reasons") == 0
    )
