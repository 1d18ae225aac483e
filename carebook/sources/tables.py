"""Explicit schemas of the project tables and a reader that applies them.

Reading with a declared schema keeps types stable across exports and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _DT, _L, _TS, _I, _B = (
    T.StringType(), T.DoubleType(), T.DateType(), T.LongType(), T.TimestampNTZType(),
    T.IntegerType(), T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "facilities": _schema(
        ("location_id", _S), ("facility_name", _S), ("parent_location_id", _S), ("level", _S),
        ("state", _S), ("opened_on", _DT), ("bed_count", _I), ("is_active", _B),
    ),
    "timecards": _schema(
        ("entry_id", _L), ("staff_first_name", _S), ("staff_last_name", _S),
        ("pay_period_start", _DT), ("work_date", _DT), ("location_id", _S), ("pay_code", _S),
        ("schedule_hours", _D), ("hours_rounded", _D), ("loaded_at", _TS), ("memo", _S),
    ),
    "bonus_awards": _schema(
        ("award_id", _L), ("staff_first_name", _S), ("staff_last_name", _S), ("bonus", _D),
    ),
    "facility_bonuses": _schema(
        ("award_id", _L), ("name", _S), ("facility", _S), ("bonus_type", _S),
        ("effective_date", _DT), ("total_amount", _D),
    ),
    "shifts": _schema(
        ("shift_id", _L), ("staff_first_name", _S), ("staff_last_name", _S), ("location_id", _S),
        ("task_name", _S), ("start_date", _DT), ("start_time", _S), ("end_date", _DT),
        ("end_time", _S), ("schedule_hours", _D), ("pay_code", _S),
    ),
    "case_log": _schema(
        ("case_id", _L), ("dos", _DT), ("facility", _S), ("patient", _S), ("provider", _S),
        ("provider_2", _S), ("provider_type", _S), ("surgeon", _S), ("start_time", _S),
        ("end_time", _S), ("calculated_time", _D), ("file_name", _S), ("page_count", _I),
        ("notes", _S),
    ),
    "claims": _schema(
        ("claim_id", _L), ("account_no", _S), ("date_of_service", _S),
        ("primary_first_filed_date", _S), ("date_of_batch", _S), ("last_payment_date", _S),
        ("date_paid_in_full", _S), ("charge", _S), ("units", _S), ("insurance_expected", _S),
        ("primary_insurance_allowed", _S), ("total_payments_amount", _D),
        ("due_from_patient", _D), ("due_from_insurance", _D), ("first_payment_amount", _D),
        ("second_payment_amount", _D), ("third_payment_amount", _D), ("last_payment_amount", _D),
        ("secondary_insurance_code", _S), ("cpt_code", _S), ("primary_insurance_carrier_name", _S),
        ("secondary_carrier_name", _S), ("class", _S), ("provider_of_service_name", _S),
        ("referrer_of_service_name", _S), ("location_of_service_name", _S),
        ("provider_category_code", _S),
    ),
    "claim_events": _schema(
        ("event_id", _L), ("claim_id", _L), ("seq", _L), ("op", _S), ("changed_at", _TS),
        ("received_at", _TS), ("status", _S), ("total_payments_amount", _D),
        ("due_from_patient", _D), ("due_from_insurance", _D), ("last_payment_date", _DT),
        ("date_paid_in_full", _DT),
    ),
    "pay_rates": _schema(
        ("rate_id", _L), ("staff_first_name", _S), ("staff_last_name", _S), ("effective_from", _DT), ("hourly_rate", _D),
    ),
    "remit_messages": _schema(
        ("msg_id", _L), ("received_at", _TS), ("source", _S), ("payer", _S), ("body", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
