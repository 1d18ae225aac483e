"""Physical-plan checks: the core jobs stay JVM-side, partitioned and pruned."""

from __future__ import annotations

import pytest

from carebook.plans import claims, remits, timecards, workforce

CORE = [
    (workforce, "location_contribution"), (workforce, "bonus_proportional"), (workforce, "bonus_by_facility"),
    (workforce, "shift_classification"), (workforce, "shift_classification_per_case"),
    (workforce, "timecard_case_match"), (workforce, "overlapping_shifts"), (claims, "claim_features_basic"),
    (claims, "claims_trailing_30d"), (timecards, "timecard_current"), (remits, "remit_flatten"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CORE, ids=[n for _, n in CORE])
def test_no_cartesian_python_or_single_partition_window(spark, sf0001, module, name):
    plan = plan_text(getattr(module, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(timecards.pay_code_counts(spark, sf0001))
    assert "ReadSchema: struct<pay_code:string>" in plan


def test_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from carebook.sources.tables import read_table

    df = read_table(spark, sf0001, "claim_events").filter(F.col("op") == "D").select("claim_id")
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,D)]" in plan_text(df)
