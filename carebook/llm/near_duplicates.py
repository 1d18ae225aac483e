"""Near-duplicate groups by MinHash with tensored banding.

Plain banding needs its own MinHash functions for every table.  Here two small collections of
bands are computed, and each pair of a band from the first and a band from the second is the key
of one table: n squared tables for twice n bands.  There are as many bands as the threshold needs:
a pair of documents at the threshold shares no table with a probability below ``MISSED``.

Documents with equal shingle sets form a class, and only one document of each class goes on.
Inside the tables' buckets, pairs are found in two steps that never list all pairs of a bucket:

1. every member is checked against one leader per bucket (another one for each band of the first
   collection), and the confirmed links are joined into components;
2. buckets that still hold several components are compared in blocks by longer MinHash sketches,
   and only pairs from different components with similar sketches are checked.

Every link is confirmed on the full shingle sets of the two texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick, text_slices
from carebook.llm.components import components
from carebook.llm.shingles import TokenHasher, hash_functions, mix, permuted, shared_count, shingle_sets
from carebook.session import fresh_path

MISSED = 0.0002
ROWS = 3
BLOCK = 1000
#: Bytes of a sketch, one for each MinHash function, and of its start, which is compared first.
SKETCH, SKETCH_START = 1024, 64
#: Standard deviations that a sketch may lie below the threshold: three in a million lie lower.
SKETCH_SLACK = 4.5

_SIGNATURE = "doc_id long, text_id long, n_shingles long, set_id long, first array<long>, second array<long>"


def band_count(percent: int) -> int:
    """Bands of a collection: 10 for 85 percent, 13 for 80, and many more for low thresholds."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    other = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED / 2) / math.log(other)) if other else 1


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)


def _minima(sets: list[np.ndarray], functions: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each set; an empty set has zeros."""
    sizes = np.array([len(x) for x in sets], np.int64)
    full = np.flatnonzero(sizes)
    minima = np.zeros((len(sets), len(functions)), np.uint64)
    if len(full):
        flat, begins = np.concatenate(sets), np.r_[0, np.cumsum(sizes[full])[:-1]]
        for k, function in enumerate(functions):
            minima[full, k] = np.minimum.reduceat(permuted(flat, function), begins)
    return minima


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    hasher, functions = TokenHasher(), hash_functions(2 * n_bands * ROWS)
    for batch in batches:
        ids = batch.column(0)
        for start, texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts, hasher)
            minima = _minima(sets, functions)
            bands = np.zeros((len(sets), 2 * n_bands), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + minima[:, row::ROWS])
            signed = bands.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids.slice(start, len(texts)),
                batch.column(2).slice(start, len(texts)),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array(_set_ids(sets)),
                pa.array(list(signed[:, :n_bands]), pa.list_(pa.int64())),
                pa.array(list(signed[:, n_bands:]), pa.list_(pa.int64())),
            ], ["doc_id", "text_id", "n_shingles", "set_id", "first", "second"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text and hash of the text; the id and the hash together name a row, as ids can repeat or be null."""
    plain = pick(docs, id_col, text_col).toDF("doc_id", "text")
    return plain.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Hash of the text, shingle count, id of the shingle set and both collections of bands of each document."""
    n_bands = band_count(percent)
    return _texts(docs, id_col, text_col).mapInArrow(lambda batches: _signatures(batches, n_bands), _SIGNATURE)


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _memberships(classes: DataFrame, n_bands: int) -> DataFrame:
    """Bucket key, table, member and the bucket's leader, for each bucket of two members or more.

    The leader is the member whose id comes first after an exclusive or with a mask, which
    differs between the bands of the first collection and needs no sort.
    """
    # a row becomes a key for every pair of bands, so a few tasks with many small rows would sort far too many keys
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (classes.select("set_id", "first", "second").repartition(tasks, "set_id")
            .select("set_id", "second", F.posexplode("first").alias("i", "a"))
            .select("set_id", "i", "a", F.posexplode("second").alias("j", "b"))
            .select("set_id", (F.col("i") * n_bands + F.col("j")).alias("table"), F.xxhash64("i").alias("mask"),
                    F.xxhash64("i", "a", "j", "b").alias("bucket")))
    leaders = (keys.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("mask").alias("mask"),
        F.min(F.col("set_id").bitwiseXOR(F.col("mask"))).alias("least"))
        .where("members > 1").select("bucket", "members", F.col("least").bitwiseXOR(F.col("mask")).alias("leader")))
    return keys.drop("mask").join(leaders, "bucket")


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    hasher = TokenHasher()
    for batch in batches:
        left, right = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        texts = [batch.column(k).cast(pa.binary()) for k in (2, 3)]
        keep = np.zeros(len(left), bool)
        for i in range(len(left)):
            sets = shingle_sets([x[i].as_py() for x in texts], hasher)
            both = shared_count(*sets)
            keep[i] = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
        yield pa.RecordBatch.from_arrays([pa.array(left[keep]), pa.array(right[keep])], ["a", "b"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds sketches."""
    hasher, functions = TokenHasher(), hash_functions(SKETCH, seed=11)
    for batch in batches:
        for start, texts in text_slices(batch.column(1)):
            sketches = mix(_minima(shingle_sets(texts, hasher), functions)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(start, len(texts)).columns, pa.array([x.tobytes() for x in sketches], pa.binary())],
                ["set_id", "text", "sketch"])


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs of classes whose full shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long").distinct()


def _least_share(percent: int, size: int) -> float:
    """Equal bytes that two sketches of ``size`` bytes have at least, if the sets are similar enough."""
    share = percent / 100
    return share - SKETCH_SLACK * (share * (1 - share) / size) ** 0.5


def _unlike(block: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from different components with similar sketches, for one pair of blocks.

    Two members that share several tables are a pair only in the first one.
    """
    ids, roots, own = (block[c].to_numpy() for c in ("set_id", "root", "block"))
    first, second = (np.stack(block[c]) for c in ("first", "second"))
    sketches = np.frombuffer(b"".join(block["sketch"]), np.uint8).reshape(len(block), -1)
    band = divmod(int(block["table"].iloc[0]), second.shape[1])
    high = np.flatnonzero(own == block["high"].iloc[0])
    for i in np.flatnonzero(own == block["low"].iloc[0]):
        near = high[roots[high] != roots[i]]
        for bands, table in zip((first, second), band):
            near = near[np.argmax(bands[near] == bands[i], axis=1) == table]
        for size in (SKETCH_START, SKETCH):
            equal = np.count_nonzero(sketches[near, :size] == sketches[i, :size], axis=1)
            near = near[equal >= _least_share(percent, size) * size]
        if len(near):
            yield np.full(len(near), ids[i]), ids[near]


def _across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    found = [x for _, block in rows.groupby(["bucket", "low", "high"], sort=False) for x in _unlike(block, percent)]
    if not found:
        return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
    one, two = (np.concatenate([x[k] for x in found]) for k in (0, 1))
    return pd.DataFrame({"a": np.minimum(one, two), "b": np.maximum(one, two)}).drop_duplicates()


def _leftover(memberships: DataFrame, roots: DataFrame, classes: DataFrame, texts: DataFrame,
              percent: int) -> DataFrame:
    """Unchecked pairs from different components that share a bucket and have similar sketches."""
    labelled = memberships.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    mixed = labelled.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    mixed = mixed.where("low <> high and n > 2").select("bucket", "n")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = (labelled.join(mixed.select("bucket"), "bucket").join(texts.select("set_id", "sketch"), "set_id")
            .join(classes.select("set_id", "first", "second"), "set_id")
            .withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    # many small buckets share a task's group; the rows of a pair of blocks stay together
    size = mixed.agg(F.sum(F.col("n") * F.ceil(F.col("n") / BLOCK))).first()[0] or 0
    shard = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(int(size) // (4 * BLOCK) + 1))
    return rows.groupBy(shard.alias("shard")).applyInPandas(
        lambda group: _across(group, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80) -> DataFrame:
    """Component of near duplicates of each document.

    Two documents are linked if 100 times the shared shingles are at least ``percent`` times the
    shingles of either.  Returns ``doc_id``, ``text_id`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the document's own included) and
    ``kept`` (true for the row with that smallest id).

    Null and empty texts have no shingles and no links, and are kept.  Every row is judged by its
    own text, whether its id is repeated or null.  Null ids come last; among rows of one id the
    smallest ``text_id`` is kept.  Rows that repeat both id and text get the same result.  Other
    columns are left out.
    """
    signed = _written(signatures(docs, id_col, text_col, percent), "near-duplicate-signatures")
    classes = _written(
        signed.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")).alias("row"), *[F.first(c).alias(c) for c in ("first", "second")]),
        "near-duplicate-classes")
    memberships = _written(_memberships(classes, band_count(percent)), "near-duplicate-buckets")
    wanted = memberships.select("set_id").distinct().join(
        classes.select("set_id", F.col("row.doc_id").alias("of_id"), F.col("row.text_id").alias("of_text")), "set_id")
    texts = _written(
        wanted.join(_texts(docs, id_col, text_col), F.expr("doc_id <=> of_id and text_id = of_text"))
        .select("set_id", "text").mapInArrow(_sketched, "set_id long, text string, sketch binary")
        .dropDuplicates(["set_id"]), "near-duplicate-texts")

    pairs = memberships.where("set_id <> leader").select(
        F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()
    links = _written(_confirmed(pairs, texts, percent), "near-duplicate-links")
    roots = components(links, "a", "b")
    rest = _leftover(memberships, roots, classes, texts, percent).join(pairs, ["a", "b"], "left_anti")
    more = _written(_confirmed(rest, texts, percent), "near-duplicate-links")
    roots = components(roots.toDF("a", "b").unionByName(more), "a", "b")

    placed = classes.select("set_id", "row").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))
    groups = placed.groupBy("root").agg(F.min("row").alias("least"))
    found = signed.select("doc_id", "text_id", "n_shingles", "set_id").join(
        placed.join(groups, "root").select("set_id", "least"), "set_id", "left")
    return found.select(
        "doc_id", "text_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.expr("least is null or (doc_id <=> least.doc_id and text_id = least.text_id)").alias("kept"))
