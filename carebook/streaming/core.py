"""Stream sources, sinks and stateful operators.

Sources are folders of files read with an explicit schema; ``max_files``
bounds each micro-batch.  Sinks are idempotent per batch: a batch writes only
into a folder named by its batch id (overwritten on replay) or into Spark's
exactly-once file sink, so a restart from the checkpoint never writes a row
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.functions.dates import instant_to_ntz, ntz_to_instant
from carebook.session import read_if_present
from carebook.operators import cdc
from carebook.operators.remit import dead_letter_reasons, remit_parse, remit_schema_validation
from carebook.sources.files import partitioned_write

DAY = "1 day"


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                  max_files: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Files of ``folder`` (optionally only those matching ``glob``) as a stream.

    With ``archive_dir`` set, files are moved there once their batch commits.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(folder)


def run(writer, trigger: dict | None = None) -> None:
    """Start a stream and wait for it; by default process what is available and stop."""
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_folder(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink writing each batch to ``root/batch=<id>`` (replay-safe)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of all batch folders written by :func:`batch_folder`."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    found = read_if_present(spark, root, full)
    return spark.createDataFrame([], schema) if found is None else found.drop("batch")


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest batch folder of a complete-mode result."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    df = spark.read.schema(full).parquet(root)
    last = df.select(F.max("batch")).scalar()
    return df.filter(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- event-time windows

def window_counts(events: DataFrame, size: str = DAY, slide: str | None = None) -> DataFrame:
    """Events per operation in event-time windows of ``changed_at`` (no rows dropped)."""
    w = F.window("changed_at", size, slide) if slide else F.window("changed_at", size)
    return events.groupBy(w.alias("w"), "op").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "events"
    )


WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("op", T.StringType()), T.StructField("events", T.LongType()),
])


def stream_window_counts(events: DataFrame, out: str, checkpoint: str, slide: str | None = None,
                         trigger: dict | None = None) -> None:
    """Complete-mode window counts; every batch writes the whole (small) result."""
    writer = window_counts(events, DAY, slide).writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint).foreachBatch(batch_folder(out))
    run(writer, trigger)


LATE_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
])


def late_drop_counts(events: DataFrame, delay: str = DAY) -> DataFrame:
    """Daily counts with a watermark of ``delay``; append mode emits closed windows.

    ``withWatermark`` needs a zoned timestamp, so the wall-clock time is
    reinterpreted as UTC and the windows converted back afterwards.
    """
    ev = events.withColumn("_t", ntz_to_instant("changed_at")).withWatermark("_t", delay)
    return ev.groupBy(F.window("_t", DAY).alias("w")).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("_ws"), F.col("w.end").alias("_we"), "events"
    )


def stream_late_drop(events: DataFrame, out: str, checkpoint: str, delay: str = DAY,
                     trigger: dict | None = None) -> None:
    def write(df: DataFrame, batch_id: int) -> None:
        df.select(instant_to_ntz("_ws").alias("window_start"), instant_to_ntz("_we").alias("window_end"),
                  "events").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = late_drop_counts(events, delay).writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint).foreachBatch(write)
    run(writer, trigger)


def open_windows_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state when the stream ended.

    Read through the state-store data source, so the final open windows are
    emitted from the stream's own state rather than recomputed from input.
    """
    state = spark.read.format("statestore").load(checkpoint)
    key = state.select("key.*").columns[0]
    value = state.select("value.*").columns
    count_col = [c for c in value if "count" in c.lower()] or value
    return state.select(
        instant_to_ntz(F.col(f"key.{key}.start")).alias("window_start"),
        instant_to_ntz(F.col(f"key.{key}.end")).alias("window_end"),
        F.col(f"value.{count_col[0]}").cast("long").alias("events"),
    )


# ---------------------------------------------------------------- events once

def stream_first_copies(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Write each ``event_id`` once, as its earliest-received copy, to ``out`` by batch and day of the event.

    Copies of an event carry the same ``changed_at``, so a batch is compared with what earlier batches wrote
    for the days of its own events.  That takes no state beside the output, however long the stream runs.
    A batch writes a folder of its own and looks at earlier ones only, so it can be replayed.
    """
    day = F.coalesce(F.to_date("changed_at"), F.lit("1970-01-01").cast("date"))
    columns = T.StructType([*events.schema, T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])

    def write(df: DataFrame, batch_id: int) -> None:
        days = [r.day for r in df.select(day.alias("day")).distinct().collect()]
        fresh = cdc.distinct_events(df).withColumn("day", day)
        written = read_if_present(df.sparkSession, out, columns)
        if written is not None and days:
            seen = written.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("event_id", "day")
            fresh = fresh.join(seen, ["event_id", "day"], "left_anti")
        partitioned_write(fresh, f"{out}/batch={batch_id}", ["day"], spread=["event_id"])

    run(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def stream_to_files(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append a stream to Parquet through Spark's exactly-once file sink."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint)
    run(writer, trigger)


# ---------------------------------------------------------------- latest change of each claim

def stream_latest_changes(events: DataFrame, checkpoint: str, trigger: dict | None = None,
                          refresh: Callable[[], None] | None = None, every: float = 300) -> None:
    """Keep the latest change of every claim in the state of a streaming aggregation.

    A later (seq, event_id) always wins, whatever order batches arrive in, and a delete is kept, so that an
    older change arriving later cannot bring a claim back.  The state belongs to the checkpoint: a restart goes
    on where the last batch ended, and a replayed batch starts from the state before it.  ``refresh`` is called
    every ``every`` seconds while the stream runs, and once more at its end.
    """
    query = cdc.winning_events(events).writeStream.outputMode("update").format("noop").option(
        "checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    while not query.awaitTermination(every):
        if refresh and query.lastProgress:
            refresh()
    if refresh:
        refresh()


def latest_changes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest change of every claim after the last completed batch, one row each."""
    return spark.read.format("statestore").load(checkpoint).select("key.claim_id", "value.max.*")


def balance_by_status(state: DataFrame) -> DataFrame:
    """Claim counts and balances per normalised current status."""
    return state.groupBy(F.upper(F.trim("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("due_from_patient"), F.lit(0.0)).alias("due_patient"),
        F.coalesce(F.sum("due_from_insurance"), F.lit(0.0)).alias("due_insurance"),
    )


# ---------------------------------------------------------------- remittance streams

def stream_remit_parse(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Parsed remittances appended exactly once to ``out``."""
    stream_to_files(remit_parse(messages), out, checkpoint, trigger)


def match_postings(payments: DataFrame, remittances: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of payment and remittance of one claim received at most ``days`` apart, and rows of either side alone.

    For two streams in order of ``received_at``.  A row waits in the join's state until the other stream is
    ``days`` past it.  The watermark trails by a second, since a row as old as the watermark would count as late.
    """
    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("claim_id").alias(f"{name}_claim"), *columns, ntz_to_instant("received_at").alias(f"{name}_at")
                         ).withWatermark(f"{name}_at", "1 second")

    p = side(payments, "payment", "event_id", F.col("total_payments_amount").alias("recorded"))
    # a remittance without a claim gets a key that no payment has
    r = side(remittances, "remit", "msg_id", F.col("paid_total").alias("remitted")).withColumn(
        "remit_key", F.coalesce(F.col("remit_claim").cast("string"), F.concat(F.lit("message "), "msg_id")))
    span = F.expr(f"interval {24 * days} hours")
    near = (F.col("remit_at") >= F.col("payment_at") - span) & (F.col("remit_at") <= F.col("payment_at") + span)
    return p.withColumn("payment_key", F.col("payment_claim").cast("string")).join(
        r, (F.col("payment_key") == F.col("remit_key")) & near, "full").select(
        F.coalesce("payment_claim", "remit_claim").alias("claim_id"), "event_id", "msg_id",
        F.when(F.col("msg_id").isNull(), "no_remittance").when(F.col("event_id").isNull(), "no_payment").otherwise("matched").alias("outcome"),
        "recorded", "remitted")


def waiting_postings(spark: SparkSession, checkpoint: str, written: DataFrame) -> DataFrame:
    """Rows still in the state of :func:`match_postings` that no written pair holds, as rows of one side alone."""
    def side(name: str, key: str, outcome: str, **columns: str) -> DataFrame:
        state = spark.read.format("statestore").option("joinSide", name).load(checkpoint).select("value.*")
        alone = state.join(written.where("outcome = 'matched'").select(key), key, "left_anti")
        named = {"claim_id": "bigint", "event_id": "bigint", "msg_id": "bigint", "recorded": "double", "remitted": "double"}
        values = {c: F.col(columns.get(c, c)) if columns.get(c, c) in state.columns else F.lit(None).cast(t) for c, t in named.items()}
        return alone.select(*[v.alias(c) for c, v in values.items()], F.lit(outcome).alias("outcome")).select(*written.columns)

    return side("left", "event_id", "no_remittance", claim_id="payment_claim").unionByName(
        side("right", "msg_id", "no_payment", claim_id="remit_claim"))


def dead_letter_split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good parsed rows, bad rows with reasons)`` of one batch of messages."""
    v = remit_schema_validation(batch, keep=["received_at", "body"])
    v = v.withColumn("reasons", dead_letter_reasons(v))
    bad = v.filter(F.size("reasons") > 0).select("msg_id", "received_at", "reasons", "body")
    good_ids = v.filter(F.size("reasons") == 0).select("msg_id")
    good = remit_parse(batch.join(good_ids, "msg_id", "left_semi"))
    return good, bad


def stream_dead_letter(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Clean sink, dead-letter table and per-batch counts, each replay-safe by batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        good, bad = dead_letter_split(df)
        good.write.mode("overwrite").parquet(f"{root}/clean/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{root}/dead_letter/batch={batch_id}")
        g = df.sparkSession.read.parquet(f"{root}/clean/batch={batch_id}").count()
        b = df.sparkSession.read.parquet(f"{root}/dead_letter/batch={batch_id}").count()
        df.sparkSession.createDataFrame([(batch_id, g, b)], "batch_id long, good long, bad long").write.mode(
            "overwrite").parquet(f"{root}/counts/batch={batch_id}")
        df.unpersist()

    run(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)
