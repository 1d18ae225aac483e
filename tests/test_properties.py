"""Properties and brute-force checks of the distributed operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carebook.functions.ordering import exact_quantiles, group_positions, ordered_index
from carebook.operators import cdc, forecast
from carebook.operators import timecards as tc
from carebook.operators import workforce as wf
from carebook.plans import changes
from carebook.sources.claims import claims_typed
from carebook.sources.tables import read_table


def test_ordered_index_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    idx = ordered_index(df, ["g", "v"], partitions=7).toPandas().sort_values("_pos")
    assert list(idx["_pos"]) == list(range(5000))
    assert list(zip(idx["g"], idx["v"])) == sorted(zip(idx["g"], idx["v"]))


def test_group_positions_match_row_number(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 2000), "v": rng.integers(0, 50, 2000), "k": np.arange(2000)})
    df = spark.createDataFrame(pdf)
    got = group_positions(df, ["g"], ["v", "k"]).toPandas()
    pdf["g2"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g2", "v", "k"])
    pdf["rank0"] = pdf.groupby("g2").cumcount()
    merged = got.merge(pdf[["k", "rank0"]], on="k")
    assert (merged["_rank0"] == merged["rank0"]).all() and len(merged) == 2000


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.choice(["x", "y", "z"], 3001), "v": rng.normal(size=3001)})
    pdf.loc[::17, "v"] = None
    rows = [(g, None if pd.isna(v) else float(v)) for g, v in zip(pdf["g"], pdf["v"])]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], ["q1", "med", "p90"]).toPandas()
    for _, row in got.iterrows():
        vals = pdf.loc[pdf["g"] == row["g"], "v"].dropna().to_numpy()
        assert row["n"] == len(vals)
        assert row["q1"] == pytest.approx(np.quantile(vals, 0.25))
        assert row["med"] == pytest.approx(np.median(vals))
        assert row["p90"] == pytest.approx(np.quantile(vals, 0.9))


def test_exact_quantiles_with_one_frequent_value(spark):
    values = np.r_[np.full(9000, 4.0), np.random.default_rng(8).integers(0, 9, 1000)]
    df = spark.createDataFrame([(None if i % 2 else "x", float(v)) for i, v in enumerate(values)], "g string, v double")
    for groups, parts in ((["g"], {"x": values[::2], None: values[1::2]}), ([], {None: values})):
        for row in exact_quantiles(df, groups, "v", [0.0, 0.03, 0.97, 1.0], list("abcd")).collect():
            own = parts[row.g if groups else None]
            assert row.n == len(own) and list(row)[-4:] == pytest.approx(np.quantile(own, [0.0, 0.03, 0.97, 1.0]).tolist())


def test_contribution_is_unchanged_by_repartitioning(spark, sf001):
    t = read_table(spark, sf001, "timecards")
    a = sorted(map(tuple, wf.location_contribution(t).collect()))
    b = sorted(map(tuple, wf.location_contribution(t.repartition(13, "memo")).collect()))
    assert a == b


def _shift_frame(spark, sf):
    return wf.shift_spans(read_table(spark, sf, "shifts")).toPandas()


def test_overlapping_shifts_equal_brute_force(spark, sf001):
    s = _shift_frame(spark, sf001).dropna(subset=["shift_start", "shift_end"])
    pairs = s.merge(s, on="full_name", suffixes=("_a", "_b"))
    pairs = pairs[(pairs.shift_id_a < pairs.shift_id_b) & (pairs.shift_start_a < pairs.shift_end_b)
                  & (pairs.shift_start_b < pairs.shift_end_a)]
    expected = set(zip(pairs.shift_id_a, pairs.shift_id_b))
    got = wf.overlapping_shifts(read_table(spark, sf001, "shifts")).collect()
    assert {(r.shift_id_a, r.shift_id_b) for r in got} == expected
    assert len(got) == len(expected)


def test_per_case_equals_all_pairs_rule(spark, sf001):
    """The day-bucketed per-case labels equal the rule applied to all pairs."""
    cases_df, shifts_df = read_table(spark, sf001, "case_log"), read_table(spark, sf001, "shifts")
    p = wf.case_providers(cases_df).dropna(subset=["actual_start", "actual_end"]).toPandas()
    s = _shift_frame(spark, sf001).dropna(subset=["shift_start", "shift_end"])
    m = p.merge(s, left_on=["full_name", "facility"], right_on=["full_name", "location_id"])
    m["contains"] = (m.actual_start >= m.shift_start) & (m.actual_end <= m.shift_end)
    m["bonus"] = m.pay_code.fillna("").str.upper() == "BONUS"
    expected = {}
    for key, g in m.groupby(["case_id", "provider_role"]):
        nb = int((g.contains & ~g.bonus).sum())
        b = int((g.contains & g.bonus).sum())
        if nb:
            expected[key] = ("Callback", nb, len(g))
        elif not b:
            expected[key] = ("Overtime", 0, len(g))
    got = {(r.case_id, r.provider_role): (r.work_type, r.containing_shifts, r.matched_shifts)
           for r in wf.shift_classification_per_case(cases_df, shifts_df).collect()}
    assert got == expected


def test_timecard_case_match_equals_brute_force(spark, sf001):
    t = read_table(spark, sf001, "timecards")
    c = read_table(spark, sf001, "case_log")
    tp = t.select("entry_id", wf.full_name("staff_first_name", "staff_last_name").alias("full_name"),
                  "location_id", "work_date").toPandas().dropna()
    cp = wf.provider_rows(c, ["dos", "facility"]).filter("is_valid").select(
        "case_id", "provider_role", "full_name", "facility", "dos").toPandas().dropna()
    m = tp.merge(cp, left_on=["full_name", "location_id", "work_date"], right_on=["full_name", "facility", "dos"])
    got = wf.timecard_case_match(t, c).count()
    assert got == len(m)


def test_snapshot_diff_law(spark, sf001):
    events = read_table(spark, sf001, "claim_events")
    old = cdc.claim_state_as_of(events, changes.SNAPSHOT_OLD)
    new = cdc.claim_state_as_of(events, changes.SNAPSHOT_NEW)
    diff = cdc.snapshot_diff(old, new)
    rebuilt = cdc.apply_diff(old, diff)
    cols = ["claim_id", *cdc.TRACKED]
    assert sorted(map(tuple, rebuilt.select(*cols).collect())) == sorted(map(tuple, new.select(*cols).collect()))


def test_later_as_of_keeps_claims_unless_deleted(spark, sf001):
    events = read_table(spark, sf001, "claim_events")
    old = {r.claim_id for r in cdc.claim_state_as_of(events, changes.SNAPSHOT_OLD).collect()}
    new = {r.claim_id for r in cdc.claim_state_as_of(events, changes.SNAPSHOT_NEW).collect()}
    deleted = {r.claim_id for r in cdc.latest_per_claim(
        events.filter(F.col("changed_at") <= F.lit(changes.SNAPSHOT_NEW))).filter("op = 'D'").collect()}
    assert old - new <= deleted


def test_upsert_is_idempotent_and_rejects_duplicates(spark, sf001):
    base = cdc.base_state(claims_typed(read_table(spark, sf001, "claims")))
    src = cdc.upsert_source(read_table(spark, sf001, "claim_events"))
    cols = list(cdc.TRACKED)
    once = cdc.merge_upsert(base, src, ["claim_id"], cols).drop("origin")
    twice = cdc.merge_upsert(once, src, ["claim_id"], cols).drop("origin")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    with pytest.raises(cdc.DuplicateKeyError):
        cdc.merge_upsert(base, src.unionByName(src.limit(1)), ["claim_id"], cols).count()


def test_split_is_repeatable_and_local(spark, sf001):
    feats = forecast.claim_features_extended(claims_typed(read_table(spark, sf001, "claims")))
    a = {r.claim_id: r.split for r in forecast.claim_train_test_split(feats).collect()}
    b = {r.claim_id: r.split for r in forecast.claim_train_test_split(feats.repartition(5)).collect()}
    assert a == b
    some = spark.createDataFrame([(k,) for k in list(a)[:50]], "claim_id long")
    c = {r.claim_id: r.split for r in some.select("claim_id", forecast.split_column().alias("split")).collect()}
    assert all(a[k] == v for k, v in c.items())


def test_split_share_is_near_twenty_percent(spark):
    df = spark.range(0, 200_000).withColumnRenamed("id", "claim_id")
    share = df.select(forecast.split_column().alias("s")).filter("s = 'test'").count() / 200_000
    assert abs(share - 0.2) < 0.01


def test_feature_set_difference_on_reference_row(spark):
    row = [(1, "A1", "2024-01-01", "2024-01-04", "2024-01-03", "2024-01-21", "2024-01-31", "200", "1", "50", "60",
            150.0, 10.0, 30.0, 100.0, -20.0, None, 70.0, None, "99213", "Carrier", None, "C", "P", "R", "L", "X")]
    from carebook.sources.tables import SCHEMAS

    typed = claims_typed(spark.createDataFrame(row, SCHEMAS["claims"]))
    ext = forecast.claim_features_extended(typed).first()
    basic = forecast.claim_features_basic(typed).first()
    assert (ext.days_to_paid_in_full, ext.filed_delay, ext.batch_delay, ext.last_payment_gap) == (30, 3, 2, 10)
    assert (ext.partial_payment_ratio, ext.balance_remaining, ext.payment_count) == (0.75, 40.0, 3)
    assert (basic.days_to_paid_in_full, basic.filed_delay, basic.batch_delay, basic.last_payment_gap) == (30, 3, 2, 20)
    assert (basic.partial_payment_ratio, basic.balance_remaining, basic.payment_count) == (0.75, 50.0, 1)


def test_claims_typed_parsing_rules(spark):
    from carebook.functions.dates import parse_strict_date
    from carebook.functions.numbers import parse_plain_decimal

    texts = ["2024-02-29", "2023-02-29", "2024-13-45", "01/31/2024", "1/31/2024", " 2024-01-01", "TBD", "", None,
             "00/00/0000", "N/A"]
    dates = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_strict_date("t")).collect()]
    assert dates == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 31), None, None, None, None, None, None, None]
    nums = ["12.5", "-3", "+4.", "1e3", "$1,234.50", "N/A", "#VALUE!", "", "1e999", "NaN", " 5"]
    vals = [r[0] for r in spark.createDataFrame([(t,) for t in nums], "t string").select(parse_plain_decimal("t")).collect()]
    assert vals == [12.5, -3.0, 4.0, 1000.0, None, None, None, None, None, None, None]


def test_staff_keys_are_dense(spark, sf001):
    keys = tc.staff_surrogate_keys(read_table(spark, sf001, "timecards")).toPandas().sort_values("staff_key")
    assert list(keys.staff_key) == list(range(1, len(keys) + 1))
    assert list(zip(keys.staff_last_name, keys.staff_first_name)) == sorted(zip(keys.staff_last_name, keys.staff_first_name))


def test_salted_join_equals_plain_join(spark, sf001):
    from carebook.operators.joins import salted_join

    t, c = read_table(spark, sf001, "timecards"), read_table(spark, sf001, "case_log")
    plain = sorted(map(tuple, wf.timecard_case_match(t, c).collect()), key=repr)
    salted = sorted(map(tuple, wf.timecard_case_match(t, c, salts=7).collect()), key=repr)
    assert plain == salted
    left = spark.createDataFrame([(1, "hot", 1), (2, "hot", 1), (3, "cold", 2), (4, None, 3)], "id long, k string, v long")
    right = spark.createDataFrame([("hot", 10), ("hot", 11), ("none", 12)], "k string, w long")
    for how in ("inner", "left"):
        want = sorted(map(tuple, left.join(right, ["k"], how).collect()), key=repr)
        got = sorted(map(tuple, salted_join(left, right, ["k"], 5, how).select(*left.join(right, ["k"], how).columns).collect()), key=repr)
        assert got == want
