"""Claim payment forecast: features, repeatable split, medians and models.

Two feature sets predict ``days_to_paid_in_full``: an extended set of 24
features for boosted trees and a basic set of seven for a random forest.
Three basic features share a name with an extended one but differ in formula
(``last_payment_gap``, ``balance_remaining``, ``payment_count``).
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.functions.dates import add_fractional_days, month_key, whole_days
from carebook.functions.numbers import safe_div, sum_or_zero
from carebook.functions.ordering import dense_codes, exact_quantiles
from carebook.operators.claims import carrier_key

LABEL = "days_to_paid_in_full"
# Categorical columns label-encoded for the extended feature set.
ENCODED_COLUMNS = (
    "cpt_code", "primary_insurance_carrier_name", "secondary_carrier_name", "class",
    "provider_of_service_name", "referrer_of_service_name", "location_of_service_name",
    "provider_category_code",
)
EXTENDED_FEATURES = (
    "filed_delay", "batch_delay", "last_payment_gap", "partial_payment_ratio", "balance_remaining",
    "payment_count", "has_secondary", "charge", "insurance_expected", "primary_insurance_allowed",
    "units", "charge_per_unit", "insurance_expected_ratio", "primary_allowed_ratio", "log_charge",
    "log_units", *[f"{c}_enc" for c in ENCODED_COLUMNS],
)
#: Facts that are known while a claim is open: the gap to the last payment needs the paid date.
OPEN_FEATURES = tuple(c for c in EXTENDED_FEATURES if c != "last_payment_gap")
BASIC_FEATURES = (
    "filed_delay", "batch_delay", "last_payment_gap", "partial_payment_ratio", "balance_remaining",
    "payment_count", "has_secondary",
)
SPLIT_SEED = 42
TEST_SHARE = 0.2
# Training rows for one task, where two tasks for each core would get more.
ROWS_PER_TASK = 250_000
# Text that stands for a missing category when encoding.
MISSING_CATEGORY = "nan"


def _log1p_safe(c: str) -> Column:
    return F.when(F.col(c) > -1, F.log1p(F.col(c)))


def _count_true(*conds: Column) -> Column:
    total = F.lit(0)
    for c in conds:
        total = total + F.when(c, 1).otherwise(0)
    return total.cast("int")


def claim_features_basic(typed: DataFrame) -> DataFrame:
    """Label and the seven basic features per claim."""
    return typed.select(
        "claim_id", "account_no", "date_of_service",
        whole_days("date_paid_in_full", "date_of_service").alias(LABEL),
        whole_days("primary_first_filed_date", "date_of_service").alias("filed_delay"),
        whole_days("date_of_batch", "date_of_service").alias("batch_delay"),
        whole_days("last_payment_date", "date_of_service").alias("last_payment_gap"),
        F.when(F.col("charge") != 0, safe_div("total_payments_amount", "charge")).alias("partial_payment_ratio"),
        (F.col("charge") - F.col("total_payments_amount")).alias("balance_remaining"),
        _count_true(*[F.coalesce(F.col(c) > 0, F.lit(False)) for c in
                      ("first_payment_amount", "second_payment_amount", "third_payment_amount")]).alias("payment_count"),
        F.col("secondary_insurance_code").isNotNull().cast("int").alias("has_secondary"),
    )


def category_codes(typed: DataFrame, columns: tuple[str, ...] = ENCODED_COLUMNS) -> DataFrame:
    """``(column, text, code)``: 0-based code of each distinct text per column in
    code-point order, with null encoded as the text ``'nan'``.

    All columns are stacked and ranked in one distributed pass.
    """
    stacked = typed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                     F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias("text"))
                            for c in columns])).alias("s")
    ).select("s.column", "s.text")
    return dense_codes(stacked, "column", "text")


def claim_features_extended(typed: DataFrame) -> DataFrame:
    """Label and the 24 extended features per claim."""
    base = typed.select(
        "claim_id", "account_no", "date_of_service",
        whole_days("date_paid_in_full", "date_of_service").alias(LABEL),
        whole_days("primary_first_filed_date", "date_of_service").alias("filed_delay"),
        whole_days("date_of_batch", "date_of_service").alias("batch_delay"),
        whole_days("date_paid_in_full", "last_payment_date").alias("last_payment_gap"),
        safe_div("total_payments_amount", "charge").alias("partial_payment_ratio"),
        (F.col("due_from_patient") + F.col("due_from_insurance")).alias("balance_remaining"),
        _count_true(*[F.coalesce(F.col(c) != 0, F.lit(False)) for c in
                      ("first_payment_amount", "second_payment_amount", "third_payment_amount",
                       "last_payment_amount")]).alias("payment_count"),
        F.col("secondary_insurance_code").isNotNull().cast("int").alias("has_secondary"),
        "charge", "insurance_expected", "primary_insurance_allowed", "units",
        safe_div(F.col("charge"), F.col("units") + 1).alias("charge_per_unit"),
        safe_div(F.col("insurance_expected"), F.col("charge") + 1).alias("insurance_expected_ratio"),
        safe_div(F.col("primary_insurance_allowed"), F.col("charge") + 1).alias("primary_allowed_ratio"),
        _log1p_safe("charge").alias("log_charge"),
        _log1p_safe("units").alias("log_units"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias(f"_t_{c}") for c in ENCODED_COLUMNS],
    )
    codes = category_codes(typed)
    out = base
    for c in ENCODED_COLUMNS:
        lookup = codes.filter(F.col("column") == c).select(
            F.col("text").alias(f"_t_{c}"), F.col("code").cast("int").alias(f"{c}_enc")
        )
        out = out.join(lookup, f"_t_{c}", "left")
    return out.select("claim_id", "account_no", "date_of_service", LABEL, *EXTENDED_FEATURES)


def split_column(key: str = "claim_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'train' or 'test' as a pure function of the key and the seed."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train")


def modelable(features: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Rows whose label and every feature are non-null."""
    return features.dropna(subset=[LABEL, *feature_cols])


def claim_train_test_split(features: DataFrame, feature_cols: tuple[str, ...] = EXTENDED_FEATURES) -> DataFrame:
    return modelable(features, feature_cols).select("claim_id", split_column().alias("split"))


def feature_medians(rows: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """``(feature, median, n)``: exact medians, computed in one distributed pass."""
    stacked = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("s")
    ).select("s.feature", "s.value")
    return exact_quantiles(stacked, ["feature"], "value", [0.5], ["median"]).select("feature", "median", "n")


@dataclass
class Forecast:
    """A fitted forecast: the model, its hold-out error and the baseline's."""

    model: PipelineModel
    mae: float
    baseline_mae: float
    medians: dict[str, float]
    scaling: dict[str, tuple[float, float]] | None
    train_rows: int
    test_rows: int


def _fill_and_scale(df: DataFrame, cols: tuple[str, ...], medians: dict[str, float],
                    scaling: dict[str, tuple[float, float]] | None) -> DataFrame:
    exprs = []
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)))
        if scaling is not None:
            mean, std = scaling[c]
            x = (x - F.lit(mean)) / F.lit(std if std else 1.0)
        exprs.append(x.alias(c))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *exprs)


def fit_forecast(features: DataFrame, feature_cols: tuple[str, ...], learner: str = "gbt",
                 scale: bool = False, max_depth: int | None = None) -> Forecast:
    """Fit on the 80% training split and measure MAE in days on the 20%.

    Medians and scaling statistics are small per-feature aggregates (one row
    per feature) and are the only values brought to the driver.
    """
    rows = modelable(features, feature_cols).withColumn("_split", split_column())
    rows = rows.select("claim_id", F.col(LABEL).cast("double").alias("label"), "_split",
                       *[F.col(c).cast("double").alias(c) for c in feature_cols]).persist()
    train = rows.filter(F.col("_split") == "train")
    test = rows.filter(F.col("_split") == "test")
    medians = {r["feature"]: r["median"] for r in feature_medians(train, (*feature_cols, "label")).collect()}
    scaling = None
    if scale:
        stats = train.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in feature_cols]).first()
        scaling = {c: (stats[c][0], stats[c][1]) for c in feature_cols}
        train = _fill_and_scale(train, feature_cols, medians, scaling)
        test = _fill_and_scale(test, feature_cols, medians, scaling)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")
    if learner == "gbt":
        est = GBTRegressor(maxIter=100, maxDepth=max_depth or 5, stepSize=0.1, seed=SPLIT_SEED, maxBins=64)
    else:
        est = RandomForestRegressor(numTrees=100, maxDepth=max_depth or 10, seed=SPLIT_SEED,
                                    featureSubsetStrategy="all", maxBins=64)
    # each level of each tree runs a task for every partition, and each task reports to the driver
    n_train = train.count()
    most = max(2 * train.sparkSession.sparkContext.defaultParallelism, math.ceil(n_train / ROWS_PER_TASK))
    model = Pipeline(stages=[assembler, est]).fit(train.coalesce(most))
    scored = model.transform(test)
    label_median = medians.get("label") or 0.0
    err = scored.agg(
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.lit(label_median))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    rows.unpersist()
    return Forecast(model, err["mae"], err["base"], medians, scaling, n_train, err["n"])


def score_open_claims(forecast: Forecast, typed: DataFrame, features: DataFrame,
                      feature_cols: tuple[str, ...]) -> DataFrame:
    """Predicted days and payment date for every open claim.

    Null features are filled with the training medians (and scaled like the
    training rows) before the fitted pipeline scores them.
    """
    open_ids = typed.filter(F.col("date_paid_in_full").isNull()).select("claim_id")
    rows = features.join(open_ids, "claim_id", "left_semi")
    prepared = _fill_and_scale(rows, feature_cols, forecast.medians, forecast.scaling)
    scored = forecast.model.transform(prepared)
    return scored.select(
        "claim_id", "account_no", "date_of_service", F.col("prediction").alias("predicted_days"),
        add_fractional_days("date_of_service", "prediction").alias("predicted_paid_date"),
    )


def score_all_claims(forecast: Forecast, typed: DataFrame, features: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Predictions for the rows the model was fitted and tested on, beside their outcome, and for open claims.

    ``split`` is ``train``, ``test`` or ``open``.  Null features of open claims get the training medians.
    """
    is_open = typed.where("date_paid_in_full is null").select("claim_id", F.lit("open").alias("_open"))
    usable = F.lit(True)
    for c in (LABEL, *feature_cols):
        usable = usable & F.col(c).isNotNull()
    rows = features.join(is_open, "claim_id", "left").withColumn(
        "split", F.coalesce("_open", F.when(usable, split_column()))).where("split is not null")
    scored = forecast.model.transform(_fill_and_scale(rows, feature_cols, forecast.medians, forecast.scaling))
    return scored.select(
        "claim_id", "split", "date_of_service", F.when(F.col("split") != "open", F.col(LABEL)).alias("actual_days"),
        F.col("prediction").alias("predicted_days"), add_fractional_days("date_of_service", "prediction").alias("predicted_paid_date"))


def cash_receipts(predicted: DataFrame, typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Open claims and balances by carrier and predicted month of payment, and what was due before ``as_of``."""
    balance = F.coalesce("due_from_patient", F.lit(0.0)) + F.coalesce("due_from_insurance", F.lit(0.0))
    rows = predicted.where("split = 'open'").select("claim_id", "predicted_paid_date").join(
        typed.select("claim_id", carrier_key().alias("carrier"), balance.alias("balance")), "claim_id")
    return rows.groupBy("carrier", month_key("predicted_paid_date").alias("expected_month")).agg(
        F.count("*").alias("claims"), F.sum("balance").alias("balance"),
        sum_or_zero(F.when(F.col("predicted_paid_date") < F.lit(as_of), F.col("balance"))).alias("overdue_balance"))
