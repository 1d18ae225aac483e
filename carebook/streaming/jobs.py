"""Streaming jobs of the form ``job(spark, data_dir)``.

Each reads a table of ``data_dir`` as a file stream, processes everything
available, and returns the sink's final contents.  Checkpoints and sinks live under a fresh folder of the
shared output root, so a rerun with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.functions.text import strip_ws
from carebook.operators import cdc
from carebook.operators.remit import remit_parse
from carebook.session import fresh_path
from carebook.sources.claims import claims_typed
from carebook.sources.tables import SCHEMAS, read_table, table_path
from carebook.streaming import core

REMIT_PARSED = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("parsed", T.BooleanType()), T.StructField("claim_id", T.LongType()),
    T.StructField("check_no", T.StringType()), T.StructField("payer", T.StringType()),
    T.StructField("paid_date", T.DateType()), T.StructField("remark_codes", T.ArrayType(T.StringType())),
    T.StructField("line_count", T.IntegerType()), T.StructField("paid_total", T.DoubleType()),
])
DEAD_LETTER = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("body", T.StringType()),
])

POSTINGS = "claim_id bigint, event_id bigint, msg_id bigint, outcome string, recorded double, remitted double"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of ``data_dir`` as a stream, whether it is one file or a folder of files.

    A stream's path is a folder or a pattern; this pattern matches the table alone.
    """
    return core.stream_source(spark, table_path(data_dir, f"{{{name}}}"), SCHEMAS[name], max_files=max_files)


def event_window_counts(spark: SparkSession, events: DataFrame, root: str, slide: str | None = None) -> DataFrame:
    core.stream_window_counts(events, f"{root}/out", f"{root}/checkpoint", slide)
    return core.read_latest_batch(spark, f"{root}/out", core.WINDOW_COUNT_SCHEMA)


def claim_event_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per operation in tumbling one-day event-time windows."""
    return event_window_counts(spark, table_stream(spark, data_dir, "claim_events"), fresh_path(spark, "event_windows"))


def event_late_drop(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    core.stream_late_drop(events, f"{root}/out", f"{root}/checkpoint")
    closed = core.read_batches(spark, f"{root}/out", core.LATE_COUNT_SCHEMA)
    open_now = core.open_windows_from_state(spark, f"{root}/checkpoint")
    return closed.unionByName(open_now).groupBy("window_start", "window_end").agg(
        F.sum("events").cast("long").alias("events")
    )


def claim_event_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event counts with a one-day allowance for late arrivals."""
    return event_late_drop(spark, table_stream(spark, data_dir, "claim_events"), fresh_path(spark, "event_late_drop"))


def event_stream_dedupe(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    core.stream_first_copies(events, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(SCHEMAS["claim_events"]).parquet(f"{root}/out").select(*SCHEMAS["claim_events"].fieldNames())


def claim_event_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered change events removed; each batch is compared only with the days of its own events."""
    return event_stream_dedupe(spark, table_stream(spark, data_dir, "claim_events"), fresh_path(spark, "event_dedupe"))


def claim_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change stream merged batch by batch into the claim state."""
    root = fresh_path(spark, "claim_stream_upsert")
    core.stream_latest_changes(table_stream(spark, data_dir, "claim_events"), f"{root}/checkpoint")
    base = cdc.base_state(claims_typed(read_table(spark, data_dir, "claims")))
    return cdc.cdc_apply(base, core.latest_changes(spark, f"{root}/checkpoint"))


def live_balances(spark: SparkSession, events: DataFrame, root: str, trigger: dict | None = None, every: float = 300) -> DataFrame:
    """Keep the table ``root/balances`` fresh while the change stream runs, and return it at the end."""
    def refresh() -> None:
        current = core.latest_changes(spark, f"{root}/checkpoint").where(F.col("op") != cdc.DELETE)
        core.balance_by_status(current).coalesce(1).write.mode("overwrite").parquet(f"{root}/balances")

    core.stream_latest_changes(events, f"{root}/checkpoint", trigger, refresh, every)
    return spark.read.parquet(f"{root}/balances")


def open_balance_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts and balances per current status, refreshed within five minutes while changes stream in."""
    return live_balances(spark, table_stream(spark, data_dir, "claim_events"), fresh_path(spark, "open_balance_live"))


def remit_landing_ingest(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Parse remittances as their files arrive in ``landing``, each once, and move processed files to an archive.

    Files are archived after the batch that follows theirs has begun; the last ones stay until then.
    """
    messages = core.stream_source(spark, landing, SCHEMAS["remit_messages"], max_files=max_files, archive_dir=f"{root}/archive")
    core.stream_remit_parse(messages, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(REMIT_PARSED).parquet(f"{root}/out")


def remit_stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable or invalid remittances diverted to a dead-letter table."""
    root = fresh_path(spark, "remit_dead_letter")
    core.stream_dead_letter(table_stream(spark, data_dir, "remit_messages"), root, f"{root}/checkpoint")
    return core.read_batches(spark, f"{root}/dead_letter", DEAD_LETTER)


def postings(spark: SparkSession, events: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Match the payments in a stream of claim changes with a stream of remittances, both in order of arrival.

    Repeated changes are removed first; the table of first copies is the stream of payments.  Pairs and rows whose
    time is up are appended to ``root/out`` exactly once.  Rows that may still find a partner are added from the
    join's state, so a later run that goes on from the same ``root`` can still match them.
    """
    core.stream_first_copies(events, f"{root}/events", f"{root}/events_checkpoint")
    # one batch's files are by day of change, not of arrival: all that are there are read together, so that no row comes late
    firsts = spark.readStream.schema(SCHEMAS["claim_events"]).option("recursiveFileLookup", "true").parquet(f"{root}/events")
    payments = firsts.where(F.upper(strip_ws("status")) == "PAID")
    core.stream_to_files(core.match_postings(payments, remit_parse(messages).where("parsed")), f"{root}/out", f"{root}/checkpoint")
    written = spark.read.schema(POSTINGS).parquet(f"{root}/out")
    return written.unionByName(core.waiting_postings(spark, f"{root}/checkpoint", written))


def remit_posting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments recorded on claims against the remittances that explain them, with either side left alone."""
    return postings(spark, table_stream(spark, data_dir, "claim_events"), table_stream(spark, data_dir, "remit_messages"),
                    fresh_path(spark, "remit_postings"))
