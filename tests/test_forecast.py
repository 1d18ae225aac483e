"""Payment forecasts on made-up claims whose days to payment follow from their features."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carebook.operators import forecast as fc
from carebook.operators.claims import ar_aging
from carebook.plans import claims as plans

COLUMNS = ("amount", "kind")
PAID, OPEN = range(500), range(500, 520)


@pytest.fixture(scope="module")
def claims(spark):
    """Paid claims wait 10 days plus twice the amount, or 30 days more for kind 1; open ones lack values."""
    draw = np.random.default_rng(5)
    day = dt.date(2024, 1, 1)
    rows = [(i, f"A{i}", day, 10.0 + 2 * amount + 30 * kind, float(amount), int(kind))
            for i, amount, kind in zip(PAID, draw.integers(0, 20, len(PAID)).tolist(),
                                       draw.integers(0, 2, len(PAID)).tolist())]
    rows += [(i, f"A{i}", day, None, None if i % 2 else 4.0, None if i % 3 else 1) for i in OPEN]
    features = spark.createDataFrame(
        rows, f"claim_id long, account_no string, date_of_service date, {fc.LABEL} double, amount double, kind int")
    typed = spark.createDataFrame([(i, day if i in PAID else None) for i in (*PAID, *OPEN)],
                                  "claim_id long, date_paid_in_full date")
    return features.cache(), typed


@pytest.mark.parametrize("learner, scale", [("gbt", False), ("rf", True)])
def test_forecast_beats_the_median_and_scores_every_open_claim(claims, tmp_path, learner, scale):
    features, typed = claims
    found = fc.fit_forecast(features, COLUMNS, learner=learner, scale=scale)
    assert found.mae < found.baseline_mae / 2
    assert found.train_rows + found.test_rows == len(PAID)

    train = features.where(f"{fc.LABEL} is not null").where(fc.split_column() == "train").toPandas()
    assert len(train) == found.train_rows
    assert found.medians == {c: np.median(train[c]) for c in COLUMNS} | {"label": np.median(train[fc.LABEL])}
    if scale:
        for c in COLUMNS:
            assert found.scaling[c] == pytest.approx((train[c].mean(), train[c].std(ddof=0)))

    def predictions():
        return {r.claim_id: r.predicted_days for r in fc.score_open_claims(found, typed, features, COLUMNS).collect()}

    before = predictions()
    assert before.keys() == set(OPEN) and all(map(math.isfinite, before.values()))
    found.model.save(str(tmp_path / "model"))
    found.model = PipelineModel.load(str(tmp_path / "model"))
    assert predictions() == before


def test_training_tasks_do_not_follow_the_partitions_of_the_features(spark, claims):
    context = spark.sparkContext
    context.setJobGroup("training", "forecast over many partitions")
    try:
        fc.fit_forecast(claims[0].repartition(40), COLUMNS, learner="rf", max_depth=2)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("training") for s in status.getJobInfo(j).stageIds]
    tasks = [s.numTasks for s in stages if s and "RandomForest.scala" in s.name]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism


def test_all_claims_are_scored_beside_their_outcome(claims):
    features, typed = claims
    found = fc.fit_forecast(features, COLUMNS)
    rows = {r.claim_id: r for r in fc.score_all_claims(found, typed, features, COLUMNS).collect()}
    assert rows.keys() == {*PAID, *OPEN} and all(math.isfinite(r.predicted_days) for r in rows.values())
    assert {r.split for i, r in rows.items() if i in OPEN} == {"open"} and all(rows[i].actual_days is None for i in OPEN)
    test = [r for r in rows.values() if r.split == "test"]
    assert len(test) == found.test_rows and np.mean([abs(r.actual_days - r.predicted_days) for r in test]) == pytest.approx(found.mae)


def test_receipts_add_up_to_the_aged_balances(spark, sf001):
    typed = plans.typed_claims(spark, sf001)
    receipts = plans.cash_receipts_forecast(spark, sf001).groupBy("carrier").agg(F.sum("claims"), F.sum("balance"), F.sum("overdue_balance"))
    aged = ar_aging(typed).groupBy("carrier").agg(F.sum("claims"), F.sum("balance"))
    got = {r.carrier: tuple(r)[1:] for r in receipts.collect()}
    assert {c: v[:2] for c, v in got.items()} == {r.carrier: (r[1], pytest.approx(r[2])) for r in aged.collect()}
    assert all(-0.01 <= overdue <= balance + 0.01 for _, balance, overdue in got.values())
