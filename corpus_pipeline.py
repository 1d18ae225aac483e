"""From raw documents to token ids: quality, near duplicates, benchmark leaks, personal data, tokens.

Each stage takes (spark, docs, data_dir) and works on all that its predecessor kept; all but the
last return the columns of ``docs``.  ``run`` writes every stage's result as Parquet and reads it
again for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.llm.byte_bpe import ByteBPE
from carebook.llm.contamination import contained_items
from carebook.llm.jobs import GOOD_QUALITY, quality_model
from carebook.llm.near_duplicates import near_duplicates
from carebook.llm.personal import mask_personal_data
from carebook.session import fresh_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= GOOD_QUALITY)


def _same_row(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_id"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so a repeated or null id loses no other text.  Of rows
    that repeat both, one stays; null and empty texts all stay.
    """
    found = near_duplicates(docs).where("n_shingles > 0").groupBy("doc_id", "text_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows"))
    path = fresh_path(spark, "near-duplicates")
    found.where("not kept or rows > 1").write.parquet(path)
    found = spark.read.parquet(path)
    copies, repeated = found.where("not kept"), found.where("kept")
    left = docs.join(copies, _same_row(docs, copies), "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, _same_row(left, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, _same_row(left, repeated), "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, whether their id is repeated or null."""
    row = F.xxhash64("doc_id", "text")
    leaks = contained_items(docs.withColumn("row_id", row), spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                            id_col="row_id").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, row == F.col("leak"), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document's text."""
    encoded = docs.select("doc_id", "lang", "source", "n_chars", ByteBPE().encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
