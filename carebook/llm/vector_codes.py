"""Compression of vectors to one short code for each part, by k-means on whole numbers.

Every part of a vector has its own codebook.  A round assigns each part to its nearest entry and
moves the entries to the mean of their parts.  Most parts keep their entry, and a bound shows it
without any distance: a part that was compared with all entries keeps the gap between the nearest
and the second nearest, and the round in which it was measured.  All codebooks are kept, so it is
known how far every entry has really moved since that round, which is less than the sum of its
moves.  While the gap is larger than what its own entry and the fastest other one have moved, the
nearest entry is still the same; else the part is compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick
from carebook.session import fresh_path

#: Gaps must exceed movements by this, against rounding; distances are roots of whole numbers.
SLACK = 1e-6
ROWS = 2048

_STATE = "vec_id long, label string, vector array<long>, code binary, stamp binary, gap binary, error long, sums array<long>"
_NAMES = ["vec_id", "label", "vector", "code", "stamp", "gap", "error", "sums"]


def _columns(width: int, parts: int) -> list[slice]:
    ends = np.cumsum([0, *map(len, np.array_split(np.arange(width), parts))]).tolist()
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]


@dataclass
class Codebooks:
    """All rounds' codebooks; an entry of every part's codebook is one row of whole numbers."""

    history: list[np.ndarray]
    parts: int

    def columns(self) -> list[slice]:
        return _columns(self.history[-1].shape[1], self.parts)

    def movements(self) -> np.ndarray:
        """By part, earlier round and entry: the entry's movement since then plus the largest of the others."""
        found = []
        for at in self.columns():
            moved = np.array([np.linalg.norm(self.history[-1][:, at] - old[:, at], axis=1) for old in self.history])
            others = np.where(np.eye(moved.shape[1], dtype=bool), 0, moved[:, None, :]).max(axis=2)
            found.append(moved + others)
        return np.array(found)

    def moved_to(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """The next round: entries at the rounded-down mean of their parts; unused ones stay."""
        entries = self.history[-1].copy()
        for k, at in enumerate(self.columns()):
            used = counts[:, k] > 0
            entries[used, at] = sums[used, at] // counts[used, k, None]
        return Codebooks([*self.history, entries], self.parts)

    def decode(self, code: bytes) -> np.ndarray:
        """The whole numbers that a code stands for."""
        return np.concatenate([self.history[-1][entry, at] for entry, at in zip(code, self.columns())])

    def digest(self) -> str:
        """SHA-256 of the final entries as decimal numbers, by part, entry and position."""
        numbers = [str(x) for at in self.columns() for x in self.history[-1][:, at].ravel().tolist()]
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _assign(vectors: np.ndarray, codes: np.ndarray, stamps: np.ndarray, gaps: np.ndarray, books: Codebooks,
            movements: np.ndarray) -> None:
    """Brings codes up to the latest codebooks; only parts whose gap may have closed are compared."""
    for k, at in enumerate(books.columns()):
        due = np.flatnonzero(gaps[:, k] <= movements[k][stamps[:, k], codes[:, k]] + SLACK)
        squares = ((vectors[due, None, at] - books.history[-1][:, at]) ** 2).sum(axis=2)
        codes[due, k] = squares.argmin(axis=1)
        stamps[due, k] = len(books.history) - 1
        if squares.shape[1] > 1:
            nearest = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
            gaps[due, k] = (nearest[:, 1] - nearest[:, 0]) * (1 - SLACK)
        else:
            gaps[due, k] = np.inf


def _round(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Rows with their new codes, then one row with the sums and sizes of all entries' parts."""
    entries, width = books.history[-1].shape
    movements, columns = books.movements(), books.columns()
    sums, counts = np.zeros((entries, width), np.int64), np.zeros((entries, books.parts), np.int64)
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.int64())), ("code", pa.binary()),
                        ("stamp", pa.binary()), ("gap", pa.binary()), ("error", pa.int64()), ("sums", pa.list_(pa.int64()))])
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            codes, stamps, gaps = (np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, books.parts).copy()
                                   for name, kind in (("code", np.uint8), ("stamp", np.uint8), ("gap", np.float32)))
            _assign(vectors, codes, stamps, gaps, books, movements)
            error = np.zeros(len(vectors), np.int64)
            for k, at in enumerate(columns):
                error += ((vectors[:, at] - books.history[-1][codes[:, k], at]) ** 2).sum(axis=1)
                member = (codes[:, k] == np.arange(entries)[:, None]).astype(np.int64)
                sums[:, at] += member @ vectors[:, at]
                counts[:, k] += member.sum(axis=1)
            packed = [pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (codes, stamps, gaps)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in _NAMES[:3]), *packed, pa.array(error), pa.nulls(len(error), pa.list_(pa.int64()))],
                schema=schema)
    yield pa.RecordBatch.from_pylist([{"sums": [*sums.ravel().tolist(), *counts.ravel().tolist()]}], schema=schema)


def _remove(frame: DataFrame, path: str) -> None:
    """Removes a folder that this run wrote."""
    jvm, conf = frame.sparkSession._jvm, frame.sparkSession._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).delete(folder, True)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, Codebooks | None]:
    """A code for each vector, and the codebooks that the codes refer to.

    A component x counts as floor(scale * x), and a vector is cut into ``parts`` consecutive parts.  The
    codebooks start with the parts of the ``entries`` vectors with the smallest ids.  Each round assigns
    every part to the nearest entry, the first one of equally near ones, and moves the entries.
    Returns ``vec_id``, ``label`` (as text), ``code`` (a byte for each part) and ``error`` (squared distance
    from what the code stands for), by the codebooks after the last round.

    Vectors that are null or hold null, infinite or not-a-number components are left out; without any
    other there are no codebooks.  Shorter vectors count as padded with zeros.  Rows that repeat an id
    count each; null ids come last.  Components too large for exact 64-bit distances are an error.
    """
    if not (0 < parts and 0 < entries <= 256 and 0 <= rounds < 256):
        raise ValueError("parts must be above 0, entries 1 to 256 and rounds 0 to 255")
    plain = pick(vectors, id_col, vector_col, label_col).toDF("vec_id", "vector", "label").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<double>"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = plain.where(F.col("vector").isNotNull() & finite)
    width, largest = usable.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    if not width:
        return usable.select("vec_id", "label", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error")), None
    if scale * largest + 1 >= (2**61 / width) ** 0.5:
        raise ValueError(f"components up to {largest} are too large for exact distances at scale {scale}")
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    state = usable.select("vec_id", "label", F.concat(whole, padding).alias("vector"))
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    books = Codebooks([np.array([r.vector for r in first], np.int64)], parts)

    state = state.select("*", F.lit(bytes(parts)).alias("code"), F.lit(bytes(parts)).alias("stamp"),
                         F.lit(np.full(parts, -1, np.float32).tobytes()).alias("gap"))
    before = None
    for number in range(rounds + 1):
        path = fresh_path(vectors.sparkSession, "vector-codes")
        state.mapInArrow(lambda batches, books=books: _round(batches, books), _STATE).write.parquet(path)
        if before:
            _remove(vectors, before)
        written = vectors.sparkSession.read.schema(_STATE).parquet(path)
        state, before = written.where("vector is not null").select(_NAMES[:6]), path
        if number < rounds:
            totals = written.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n"))
            flat = np.array([r.n for r in totals.orderBy("pos").collect()], np.int64)
            size = books.history[-1].shape
            books = books.moved_to(flat[: size[0] * size[1]].reshape(size), flat[size[0] * size[1] :].reshape(-1, parts))
    return written.where("vector is not null").select("vec_id", "label", "code", "error"), books
