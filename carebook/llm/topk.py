"""Exact top-k search by inner product, as tiled matrix products.

Queries and candidates are dealt into blocks, and every pair of blocks is one tile: a matrix
product and a partial selection of the best ``k`` per query.  The partial lists are merged in two
levels.  Scores are integers: each component x counts as floor(scale * x).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16_384
#: Float products of integers are exact below this.
_EXACT = 2.0**53


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of a common width; missing trailing components count as zero."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, x in enumerate(vectors):
        out[i, : len(x)] = x
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    width = max(queries.shape[1], candidates.shape[1])
    one, two = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, candidates))
    largest = np.abs(one).max(initial=0) * np.abs(two).max(initial=0) * max(width, 1)
    if largest < _EXACT:
        return (one @ two.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return (exact(one) @ exact(two).T).astype(np.int64)


def _tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of one block for each query of another; ties go to smaller ids."""
    found = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("candidate_id", kind="stable")
        ids, columns = candidates["candidate_id"].to_numpy(), _matrix(candidates["candidate"])
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            for query, scores in zip(part["vec_id"], _scores(_matrix(part["vector"]), columns)):
                allowed = np.flatnonzero(ids != query)
                own = scores[allowed]
                if len(own) > k:
                    least = np.partition(own, len(own) - k)[len(own) - k]
                    above = np.flatnonzero(own > least)
                    chosen = np.r_[above, np.flatnonzero(own == least)[: k - len(above)]]
                    allowed, own = allowed[chosen], own[chosen]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[allowed], "score": own}))
    if not found:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
    return pd.concat(found)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``queries`` selects.

    ``queries`` is a condition on the column ``vec_id``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and with fewer candidates all are returned.
    Rows with a query's own id are not its candidates.

    Vectors that are null or hold null, infinite or not-a-number components take no part, nor do
    rows with a null id.  Of repeated ids every different vector counts once.  Shorter vectors
    count as padded with zeros.
    """
    plain = pick(vectors, id_col, vector_col).toDF("vec_id", "vector")
    doubles = F.col("vector").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = plain.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.transform(doubles, lambda x: F.floor(x * scale).cast("double")).alias("vector")).distinct()
    asked = usable.where(queries)
    n_candidates, n_queries = usable.count(), asked.count()
    rows, columns = n_queries // QUERY_BLOCK + 1, n_candidates // CANDIDATE_BLOCK + 1

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))

    # both sides stem from one table: new names keep Spark from taking their columns for the same
    offered = dealt(usable, "column", columns, "row", rows).toDF("candidate_id", "candidate", "at_column", "at_row")
    tiles = (dealt(asked, "row", rows, "column", columns).groupBy("row", "column")
             .cogroup(offered.groupBy("at_row", "at_column"))
             .applyInPandas(lambda q, c: _tile(q, c, k), "query_id long, vec_id long, score long"))

    def best(keys: list[Column], frame: DataFrame) -> DataFrame:
        # negative scores sort the best first, then smaller ids
        one = F.struct((-F.col("score")).alias("loss"), "vec_id")
        lists = frame.groupBy("query_id", *keys).agg(F.slice(F.sort_array(F.collect_list(one)), 1, k).alias("best"))
        return lists.select("query_id", F.posexplode("best")).select(
            "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.loss")).alias("score"))

    branches = int(columns**0.5) + 1
    merged = best([F.pmod(F.xxhash64("vec_id"), F.lit(branches)).alias("branch")], tiles) if columns > 1 else tiles
    return best([], merged)
