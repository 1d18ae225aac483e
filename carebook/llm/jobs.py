"""Jobs that apply the operators to the tables of a folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm import personal, secrets
from carebook.llm.byte_bpe import ByteBPE
from carebook.llm.chat import format_conversations, read_conversations
from carebook.llm.contamination import contained_items
from carebook.llm.filter_audit import audit_filters, document_cells
from carebook.llm.licenses import find_licenses
from carebook.llm.near_duplicates import near_duplicates
from carebook.llm.personal import personal_data
from carebook.llm.quality import QualityModel, fit_quality
from carebook.llm.secrets import scan_secrets
from carebook.llm.spans import count_kind, spans_text
from carebook.llm.token_files import read_token_files, write_token_files
from carebook.llm.topk import top_k
from carebook.llm.vector_codes import compress_vectors
from carebook.llm.vector_duplicates import vector_duplicates
from carebook.operators.joins import salted_join
from carebook.session import fresh_path

GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates (five-word shingles, similarity of 0.85 or more)."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85).drop("text_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item's shingles, with the item."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, whose label is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A quality model that has not seen the labels of held-out documents."""
    return fit_quality(docs, labels.where(~_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document, and whether its label was held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model(docs, _table(spark, data_dir, "labels"))
    return (docs.select("doc_id", _held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    bpe = ByteBPE()
    docs = _table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids")))
    digits = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(digits, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, size and checksum of every document's ids, read back from compressed token files."""
    path = fresh_path(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, scanned once per distinct text through a fresh ledger."""
    found = scan_secrets(_table(spark, data_dir, "documents"), fresh_path(spark, "secret-ledger"))
    return found.select("doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(spans_text("spans"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document."""
    found = personal_data(_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count_kind("base", kind).alias(f"n_{kind}") for kind in personal.KINDS],
                        F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of turns and learnt text."""
    read = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that each document contains."""
    return find_licenses(_table(spark, data_dir, "documents"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of every order of five text filters removes, for each language."""
    return audit_filters(document_cells(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to vectors of its label with a cosine of 0.98 or more, and its group."""
    return vector_duplicates(_table(spark, data_dir, "embeddings"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    # a null label is a group of its own
    rows = coded.withColumn("group", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")))
    totals = rows.groupBy("group").agg(F.sum("error").alias("label_error"))
    return salted_join(rows, totals, ["group"], 8).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.digest() if codebooks else None).cast("string").alias("codebooks_sha256"))
