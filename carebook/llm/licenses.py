"""Licence notices in documents, found by MinHash over overlapping text windows.

A window is two neighbouring five-word shingles, and windows start at every word.  Each of
``FUNCTIONS`` one-row MinHash bands keeps the smaller of a window's two hash values.  A window
that holds a notice's shingle agrees with it in a given band with a probability of one half or
more, so it is retrieved with a probability of 1 - 0.5 ** FUNCTIONS, and nearly every shingle lies in
two windows.  The shingles of retrieved windows are then compared word by word, and a document
has a notice if it contains enough of the notice's distinct shingles.  A notice of fewer than five
words is one shingle, searched for among the shingles of its own length.

Notices of related licences share most of their shingles, so one passage can hold enough of several.
Of two such notices, one counts beside the other only if the document also has most of the shingles
in which it differs; if neither has, the one with the higher containment counts.

Everything is built-in column functions; words are runs of letters and digits in lower case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick
from carebook.llm.license_notices import NOTICES

WIDTH = 5
FUNCTIONS = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(at: Column, width: int) -> Column:
    """The words of the shingle at a position of ``words``, or null past the last one."""
    return F.when(at + width <= F.size("words"), F.concat_ws(" ", *[F.get("words", at + k) for k in range(width)]))


def _windows(frame: DataFrame, width: int) -> DataFrame:
    """One row for each window of ``words``: its position ``at`` and the hashes of its two shingles.

    The last window has one shingle.  The hashes are computed once per text, before the explode:
    as columns of the exploded rows they would be computed again in every band.
    """
    hashes = F.when(F.size("words") >= width, F.transform(
        F.sequence(F.lit(0), F.size("words") - width),
        lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(width)])))
    both = frame.withColumn("one", hashes).withColumn("two", F.slice("one", 2, F.size("words")))
    pairs = F.posexplode_outer(F.arrays_zip("one", "two")).alias("at", "window")
    return both.select(*frame.columns, pairs).select(*frame.columns, "at", "window.one", "window.two")


def _differs(one: Column, other: Column) -> Column:
    """Whether most of the shingles that ``one`` has and ``other`` lacks are in the document."""
    return 2 * F.size(F.array_except(one["found"], other["whole"])) > F.size(F.array_except(one["whole"], other["whole"]))


def _better(one: Column, other: Column) -> Column:
    def rank(x: Column) -> Column:
        return F.struct(x["containment"].alias("containment"), x["shared"].alias("shared"), (-x["notice"]).alias("place"))

    return (one["notice"] != other["notice"]) & ~_differs(other, one) & (_differs(one, other) | (rank(one) > rank(other)))


def _find(plain: DataFrame, listed: DataFrame, width: int) -> DataFrame:
    """Documents and notices that share shingles of ``width`` words: the hashes ``found`` and those of the ``whole`` notice."""
    pieces = _windows(listed, width).where("one is not null").select(
        "notice", "license", _shingle(F.col("at"), width).alias("shingle"), F.col("one").alias("hash")).distinct()
    wholes = pieces.groupBy("notice", "license").agg(F.collect_set("hash").alias("whole"))
    bands = [F.xxhash64("hash", F.lit(k)).alias(f"b{k}") for k in range(FUNCTIONS)]
    known = pieces.select("hash").distinct().select(*bands).collect()

    def agrees(k: int) -> Column:
        other = F.when(F.col("two").isNotNull(), F.xxhash64("two", F.lit(k)))
        return F.least(F.xxhash64("one", F.lit(k)), other).isin([row[k] for row in known])

    retrieved = _windows(plain, width).where(F.col("one").isNotNull() & reduce(Column.__or__, map(agrees, range(FUNCTIONS))))
    shingles = retrieved.select("doc_id", "text_id", F.explode(F.array(
        _shingle(F.col("at"), width), _shingle(F.col("at") + 1, width))).alias("shingle"))
    return shingles.join(pieces, "shingle").groupBy("doc_id", "text_id", "notice").agg(
        F.collect_set("hash").alias("found")).join(wholes, "notice")


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Notices that documents contain: ``doc_id``, ``license``, ``notice`` (its number), ``shared``,
    ``notice_shingles`` and ``containment`` (their ratio, at least ``least``).

    Null and empty texts and notices without words match nothing.  Rows that repeat both
    id and text give one result.  Of notices that match the same passage, only the best one is
    returned; a notice of fewer than five words is returned also where it begins a longer one.
    ``notices`` is a table kept in the program, and all of it is searched for; its hash values become
    part of the plan.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "notice int, license string, text string").withColumn(
        "words", _words(F.col("text"))).withColumn("width", F.least(F.size("words"), F.lit(WIDTH)))
    widths = [row.width for row in listed.where("width > 0").select("width").distinct().collect()]
    plain = pick(docs, id_col, text_col).toDF("doc_id", "text").select(
        "doc_id", F.xxhash64("text").alias("text_id"), _words(F.col("text")).alias("words"))
    found = reduce(DataFrame.unionByName, [_find(plain, listed.where(F.col("width") == n), n) for n in widths])
    enough = found.withColumn("shared", F.size("found").cast("long")).withColumn(
        "notice_shingles", F.size("whole").cast("long")).withColumn(
        "containment", F.col("shared") / F.col("notice_shingles")).where(F.col("containment") >= least)
    columns = ["license", "notice", "shared", "notice_shingles", "containment"]
    together = enough.groupBy("doc_id", "text_id").agg(
        F.collect_list(F.struct(*columns, "found", "whole")).alias("all"))
    best = F.filter("all", lambda one: ~F.exists("all", lambda other: _better(other, one)))
    return together.select("doc_id", F.explode(best).alias("best")).select("doc_id", *[f"best.{c}" for c in columns])
