"""Storage jobs: file round trips, table layouts, catalog tables and database loads."""

from __future__ import annotations

import itertools

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.functions.dates import month_key
from carebook.operators import timecards as tc
from carebook.operators import workforce as wf
from carebook.operators.remit import remit_parse
from carebook.session import fresh_path
from carebook.sources import files, jdbc
from carebook.sources.claims import claims_typed
from carebook.sources.publish import publish
from carebook.sources.tables import SCHEMAS, read_table
from carebook.sources.workbook import read_workbooks
from carebook.sources.workbook_writer import write_workbooks

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("staff_first_name", T.StringType()), T.StructField("staff_last_name", T.StringType()),
    T.StructField("month", T.StringType()), T.StructField("location_id", T.StringType()),
    T.StructField("location_hours", T.DoubleType()), T.StructField("total_hours", T.DoubleType()),
    T.StructField("location_percentage", T.DoubleType()),
])
REMIT_PARSED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("parsed", T.BooleanType()), T.StructField("claim_id", T.LongType()),
    T.StructField("check_no", T.StringType()), T.StructField("payer", T.StringType()),
    T.StructField("paid_date", T.DateType()), T.StructField("remark_codes", T.ArrayType(T.StringType())),
    T.StructField("line_count", T.IntegerType()), T.StructField("paid_total", T.DoubleType()),
])
ROUNDTRIP_CLAIM_COLUMNS = [
    "claim_id", "account_no", "date_of_service", "date_paid_in_full", "charge", "total_payments_amount",
    "cpt_code", "class",
]


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def timecards_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timecards written as CSV with a header and read back with their schema."""
    out = fresh_path(spark, "timecards_csv")
    files.write_csv(read_table(spark, data_dir, "timecards"), out)
    return files.read_csv(spark, out, SCHEMAS["timecards"])


def remit_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed remittances written as JSON lines and read back with their schema."""
    out = fresh_path(spark, "remit_json")
    files.write_json_lines(remit_parse(read_table(spark, data_dir, "remit_messages")), out)
    return files.read_json_lines(spark, out, REMIT_PARSED_SCHEMA)


def case_notes_text_roundtrip(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                              whole_files: bool = False) -> DataFrame:
    """Non-null case notes written as text lines and read back as lines."""
    out = fresh_path(spark, "case_notes_text")
    notes = read_table(spark, data_dir, "case_log").filter(F.col("notes").isNotNull()).select(F.col("notes").alias("value"))
    files.write_text_lines(notes, out, mode)
    return files.read_text_lines(spark, out, whole_files)


def claims_columnar_roundtrip(spark: SparkSession, data_dir: str, fmt: str = "parquet", codec: str = "snappy") -> DataFrame:
    """Typed claims written in each columnar format and codec and read back.

    Every copy must hold the same rows as the first; the one in ``fmt`` and ``codec`` is returned.
    """
    typed = claims_typed(read_table(spark, data_dir, "claims"))
    copies, digests = {}, {}
    for kind in itertools.product(("parquet", "orc", "avro"), ("snappy", "gzip")):
        out = fresh_path(spark, "claims_{}_{}".format(*kind))
        files.write_columnar(typed, out, *kind)
        copies[kind] = files.read_columnar(spark, out, kind[0])
        rows = F.xxhash64(*typed.columns)
        digests[kind] = tuple(copies[kind].agg(F.count("*"), F.bit_xor(rows), F.sum(F.pmod(rows, F.lit(1 << 20)))).first())
    if len(set(digests.values())) > 1:
        raise ValueError(f"copies of the claims differ: {digests}")
    return copies[fmt, codec].select(*ROUNDTRIP_CLAIM_COLUMNS)


def timecards_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current timecards in one folder per month, registered as a catalog table."""
    out = fresh_path(spark, "timecards_by_month")
    cols = ["entry_id", "month", "staff_first_name", "staff_last_name", "pay_period_start", "location_id",
            "pay_code", "hours_rounded", "loaded_at"]
    current = tc.timecard_current(read_table(spark, data_dir, "timecards"))
    rows = files.with_generated(current, {"month": month_key("pay_period_start")})
    files.partitioned_write(rows, out, ["month"], spread=["entry_id"])
    schema = T.StructType([f for f in rows.schema.fields if f.name != "month"] + [T.StructField("month", T.StringType())])
    return files.register_partitioned_table(spark, _name("timecards_by_month"), out, schema, ["month"]).select(*cols)


def claims_bucketed_write(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """Typed claims saved as a catalog table in hash buckets on claim_id."""
    cols = ["claim_id", "account_no", "date_of_service", "charge", "total_payments_amount", "cpt_code"]
    typed = claims_typed(read_table(spark, data_dir, "claims"))
    return files.bucketed_save(typed, _name("claims_bucketed"), buckets, ["claim_id"],
                               path=fresh_path(spark, "claims_bucketed")).select(*cols)


def claims_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims laid out along a Z-order curve of location and service date,
    with Bloom filters on claim_id."""
    cols = ["claim_id", "location_of_service_name", "date_of_service", "charge"]
    typed = claims_typed(read_table(spark, data_dir, "claims"))
    out = fresh_path(spark, "claims_clustered")
    files.clustered_write(typed, out, ["location_of_service_name", "date_of_service"], ["claim_id"])
    return spark.read.parquet(out).select(*cols)


def facilities_save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities saved as managed, external and copied catalog tables; the drop
    semantics of each kind are checked and the copy is returned."""
    root = fresh_path(spark, "facilities_tables")
    db = _name("carebook_tables")
    names = files.save_table_kinds(spark, read_table(spark, data_dir, "facilities"), db, "facilities",
                                   f"{root}/external", f"{root}/warehouse")
    files.check_drop_semantics(spark, names)
    return spark.table(names["copy"])


def hours_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location contribution exported as CSV, one folder per location, read back."""
    out = fresh_path(spark, "hours_report")
    contrib = wf.location_contribution(read_table(spark, data_dir, "timecards"))
    files.write_csv(contrib, out, partition_by=["location_id"], spread=["staff_last_name", "staff_first_name", "month"])
    back = files.read_csv(spark, out, CONTRIBUTION_SCHEMA)
    return back.select(*CONTRIBUTION_SCHEMA.fieldNames())


#: Columns of the contribution report and their headers, as payroll receives it.
REPORT_HEADERS = {
    "staff_first_name": "Staff First Name", "staff_last_name": "Staff Last Name", "month": "Month", "location_id": "Location ID",
    "location_hours": "Location_Hours", "total_hours": "Total_Hours", "location_percentage": "Location_Percentage",
}


def write_contribution_workbooks(report: DataFrame, root: str, run: str) -> str:
    """Write the report's workbooks for ``run`` below ``root``, and return the folder that holds them all.

    Each run has a folder of its own, which replaces the one before once it is complete.
    """
    return publish(report.sparkSession, root, run, lambda folder: write_workbooks(report, folder, "location_id", REPORT_HEADERS))


def contribution_workbook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location contribution as workbooks, one for each location, read back."""
    path = fresh_path(spark, "contribution_report")
    wf.location_contribution(read_table(spark, data_dir, "timecards")).write.parquet(f"{path}/rows")
    folder = write_contribution_workbooks(spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{path}/rows"), path, "first")
    back = read_workbooks(spark, f"{folder}/workbooks", CONTRIBUTION_SCHEMA.fieldNames(), keep_empty=True)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTRIBUTION_SCHEMA])


def derby_url(name: str) -> str:
    """An in-memory embedded database reachable only from this JVM."""
    return f"jdbc:derby:memory:{name};create=true"


def contribution_jdbc_staged_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location contribution loaded into a database table through a staging table."""
    url = derby_url(_name("carebook_db"))
    contrib = wf.location_contribution(read_table(spark, data_dir, "timecards"))
    jdbc.staged_swap_write(contrib, url, "location_contribution", "location_contribution_stage", batch_size=5000)
    return jdbc.jdbc_range_read(spark, url, "location_contribution", "location_hours", CONTRIBUTION_SCHEMA,
                                partitions=1)
