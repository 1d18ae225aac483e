"""Small helpers shared by the operators: column picking and bounded slices of Arrow data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.session import fresh_path

SLICE_BYTES = 1 << 20


def pick(frame: DataFrame, *names: str) -> DataFrame:
    """The named columns, found by exact spelling, whatever else the frame holds."""
    at = [frame.columns.index(name) for name in names]
    plain = frame.toDF(*[f"c{i}" for i in range(len(frame.columns))])
    return plain.select(*[F.col(f"c{i}").alias(name) for i, name in zip(at, names)])


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to a fresh shared folder and read again, so that lost tasks repeat nothing before it."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 bytes, about ``limit`` bytes at a time, with the first one's index.

    Nulls become empty; one text longer than the limit comes alone.
    """
    if not len(texts):
        return
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        part = texts.slice(start, stop - start).cast(pa.binary())
        yield start, [x or b"" for x in part.to_pylist()]
