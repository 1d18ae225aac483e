"""Near-duplicate vectors by product quantisation.

Vectors are brought to length one and sorted into coarse inverted lists by their nearest centre.
What is left after subtracting the centre is coded by eight small codebooks, one for each part of
the vector.  A vector looks for its duplicates in its own list and in those lists that can hold
some: a table of distances between its parts and all codebook entries gives the distance to every
coded vector by eight look-ups, and only vectors that are near by this measure are compared exactly.

Neither step loses a link.  Let r be the distance of two vectors whose cosine is the threshold.
If two vectors at distance r or less lie in different lists, then one of them lies within r/2 of the
plane halfway between the two centres; so each vector probes just the lists whose plane is that
near.  And a coded vector is at most its own coding error away from the real one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.llm.columns import pick, written
from carebook.llm.components import components
from carebook.operators.joins import salted_join

#: Vectors that the centres and codebooks are learnt from, at most twice as many.
SAMPLE = 30_000
PARTS, ENTRIES = 8, 256
#: Lists: the root of the number of vectors over ``LIST_SCALE``, at most ``MAX_LISTS``.
LIST_SCALE, MAX_LISTS = 16, 2048
#: Vectors of a list that meet in one task, from either side.
BLOCK = 16_384
#: Added to distances, against rounding.
SLACK = 1e-6
#: Pairs compared exactly at a time.
PAIRS = 1 << 16


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of length one; missing trailing components count as zero."""
    out = np.zeros((len(vectors), width))
    for i, x in enumerate(vectors):
        out[i, : len(x)] = x
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares of very large or small values finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all centres."""
    both = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.maximum(both, 0)


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_squares(points[i : i + 4096], centres).argmin(1) for i in range(0, len(points), 4096)])
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Centres of the inverted lists, and one codebook for each part of the differences from them."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _centres(sample, lists)
        rest = sample - centres[_squares(sample, centres).argmin(1)]
        return cls(centres, [_centres(part, ENTRIES) for part in np.array_split(rest, PARTS, axis=1)])

    def planes(self, squares: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Distance of each vector from the plane between its own centre and every centre.

        ``squares`` holds the vectors' squared distances from the centres.
        """
        apart = np.sqrt(_squares(self.centres, self.centres))[own]
        more = squares - squares[np.arange(len(own)), own][:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(apart > 0, more / (2 * apart), 0)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of differences from a centre, and their distance from what the codes stand for."""
        codes, error = np.zeros((len(rest), PARTS), np.uint8), np.zeros(len(rest))
        for k, part in enumerate(np.array_split(rest, PARTS, axis=1)):
            squares = _squares(part, self.codebooks[k])
            codes[:, k] = squares.argmin(1)
            error += squares.min(1)
        return codes, np.sqrt(error)

    def near(self, rest: np.ndarray, codes: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Which coded vectors lie within their ``reach`` of each difference, by table look-up."""
        total = np.zeros((len(rest), len(codes)))
        for k, part in enumerate(np.array_split(rest, PARTS, axis=1)):
            total += _squares(part, self.codebooks[k])[:, codes[:, k]]
        return total <= reach**2


def _indexed(batches: Iterator[pa.RecordBatch], quantiser: Quantiser, radius: float) -> Iterator[pa.RecordBatch]:
    """Adds the vector's list, code and coding error, and the lists it has to probe."""
    width = quantiser.centres.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            vectors = _matrix(part.column("vector").to_pylist(), width)
            squares = _squares(vectors, quantiser.centres)
            own = squares.argmin(1)
            codes, errors = quantiser.encode(vectors - quantiser.centres[own])
            probed = quantiser.planes(squares, own) <= radius / 2 + SLACK
            probed[np.arange(len(own)), own] = True
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(own, pa.int32()), pa.array([x.tobytes() for x in codes], pa.binary()),
                 pa.array(errors), pa.array([np.flatnonzero(x) for x in probed], pa.list_(pa.int32()))],
                [*part.schema.names, "list", "code", "error", "probes"])


def _joined(roots: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Positions of the smallest vectors reachable, after adding links between two rows of positions."""
    while (roots[one] != roots[two]).any():
        least = np.minimum(roots[one], roots[two])
        np.minimum.at(roots, roots[one], least)
        np.minimum.at(roots, roots[two], least)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _tile(asking: pd.DataFrame, listed: pd.DataFrame, quantiser: Quantiser, radius: float, cosine: float) -> pd.DataFrame:
    """Links between vectors and members of one list: their number and the smallest id reached, by vector."""
    columns = ["id", "hash", "links", "root"]
    if not len(asking) or not len(listed):
        return pd.DataFrame({c: np.empty(0, np.int64) for c in columns})
    width, here = quantiser.centres.shape[1], int(listed["at"].iloc[0])
    asking, listed = (x.sort_values([x.columns[0], x.columns[1]]).reset_index(drop=True) for x in (asking, listed))
    names = pd.concat([asking[["id", "hash"]], listed[["listed_id", "listed_hash"]].set_axis(["id", "hash"], axis=1)])
    names = names.drop_duplicates().sort_values(["id", "hash"]).reset_index(drop=True)
    place = pd.Series(names.index, index=pd.MultiIndex.from_frame(names))
    from_at = place[pd.MultiIndex.from_frame(asking[["id", "hash"]])].to_numpy()
    to_at = place[pd.MultiIndex.from_frame(listed[["listed_id", "listed_hash"]])].to_numpy()

    one, two = _matrix(asking["vector"], width), _matrix(listed["listed_vector"], width)
    codes = np.frombuffer(b"".join(listed["code"]), np.uint8).reshape(-1, PARTS)
    reach = listed["error"].to_numpy() + radius + SLACK
    own, copies, listed_copies = asking["list"].to_numpy(), asking["copies"].to_numpy(), listed["listed_copies"].to_numpy()
    centre = quantiser.centres[here]
    back = np.zeros((len(two), len(quantiser.centres)), bool)
    for k, probes in enumerate(listed["listed_probes"]):
        back[k, probes] = True
    links, roots = np.zeros(len(names), np.int64), np.arange(len(names))
    for start in range(0, len(one), 256):
        part = slice(start, start + 256)
        i, j = np.nonzero(quantiser.near(one[part] - centre, codes, reach))
        i += start
        # a pair that is found from both sides counts where the smaller id asks
        once = (from_at[i] < to_at[j]) | ((own[i] != here) & ~back[j, own[i]])
        i, j = i[once], j[once]
        exact = [np.einsum("ij,ij->i", one[i[k : k + PAIRS]], two[j[k : k + PAIRS]]) for k in range(0, len(i), PAIRS)]
        linked = np.concatenate([np.zeros(0), *exact]) >= cosine
        i, j = i[linked], j[linked]
        np.add.at(links, from_at[i], listed_copies[j])
        np.add.at(links, to_at[j], copies[i])
        roots = _joined(roots, from_at[i], to_at[j])
    found = names.assign(links=links, root=names["id"].to_numpy()[roots])
    return found[found["links"] > 0]


def _links(items: DataFrame, quantiser: Quantiser, cosine: float) -> DataFrame:
    """``id``, ``hash``, number of ``links`` and a reachable ``root`` of vectors with links, some rows for each."""
    radius = math.sqrt(2 - 2 * cosine)
    schema = T.StructType([*items.schema, *T.StructType.fromDDL("list int, code binary, error double, probes array<int>")])
    indexed = written(items.mapInArrow(lambda batches: _indexed(batches, quantiser, radius), schema), "vector-lists")
    asking = indexed.select("id", "hash", "label", "copies", "vector", "list", F.explode("probes").alias("at"))
    sizes = (indexed.select("label", F.col("list").alias("at"), F.lit(1).alias("members"), F.lit(0).alias("askers"))
             .unionByName(indexed.select("label", F.explode("probes").alias("at"), F.lit(0).alias("members"), F.lit(1).alias("askers")))
             .groupBy("label", "at").agg(F.sum("members").alias("members"), F.sum("askers").alias("askers")).where("members > 0"))
    sizes = written(sizes.select(
        "label", "at", F.ceil(F.col("members") / BLOCK).alias("rows"), F.ceil(F.col("askers") / BLOCK).alias("columns")),
        "vector-list-sizes")

    def dealt(frame: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
        """Deals the rows of a list into blocks, each of which meets every block of the other side."""
        return frame.join(sizes, ["label", "at"]).withColumn("own", F.pmod(F.xxhash64(id_col), F.col(own))).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("rows", "columns")

    members = dealt(indexed.select(
        F.col("id").alias("listed_id"), F.col("hash").alias("listed_hash"), "label", F.col("copies").alias("listed_copies"),
        F.col("vector").alias("listed_vector"), F.col("list").alias("at"), "code", "error",
        F.col("probes").alias("listed_probes")), "listed_id", "rows", "columns")
    members = members.select("listed_id", "listed_hash", F.col("label").alias("of_label"), "listed_copies", "listed_vector",
                             "at", "code", "error", "listed_probes", F.col("own").alias("row"), F.col("other").alias("column"))
    askers = dealt(asking, "id", "columns", "rows").select(
        "id", "hash", "label", "copies", "vector", "list", F.col("at").alias("asked"), F.col("own").alias("own_column"),
        F.col("other").alias("other_row"))
    return (askers.groupBy("label", "asked", "other_row", "own_column")
            .cogroup(members.groupBy("of_label", "at", "row", "column"))
            .applyInPandas(lambda one, two: _tile(one, two, quantiser, radius, cosine), "id long, hash long, links long, root long"))


def vector_duplicates(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """Links and component of each vector, where a link joins equal labels at ``cosine`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether that is its own), one row for each row.

    Vectors that are null, zero or hold null, infinite or not-a-number components link with nothing,
    nor do rows with a null label or id.  Equal vectors are compared once, and each counts as a link of
    the others.  Shorter vectors count as padded with zeros.  Rows that repeat an id are one member of
    its component, with the links of their own vector each.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"cosine must be above 0 and at most 1, not {cosine}")
    plain = pick(vectors, id_col, vector_col, label_col).toDF("vec_id", "vector", "label")
    kind = "float" if plain.schema["vector"].dataType.elementType == T.FloatType() else "double"
    plain = plain.select(F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{kind}>"), F.col("label").cast("string"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    # adding zero turns -0.0 into 0.0
    plain = plain.withColumn("vector", F.when(
        finite & some & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.transform("vector", lambda x: x + F.lit(0).cast(kind))))
    # two hashes name a vector with its label in the join below
    plain = plain.withColumn("hash", F.xxhash64("label", "vector")).withColumn(
        "check", F.when(F.col("vector").isNotNull(), F.xxhash64("vector", F.lit("check"), "label")))
    items = written(plain.where("vector is not null").groupBy("label", "hash", "check", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    count, width = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = items.select("id", "hash", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    if count > 1:
        chosen = items.where(F.pmod(F.xxhash64("hash"), F.lit(count)) < SAMPLE).limit(2 * SAMPLE).select("vector", "hash")
        sample = _matrix(chosen.toArrow().sort_by("hash").column("vector").to_pylist(), width)
        lists = min(MAX_LISTS, len(sample) // 8 + 1, int(math.sqrt(count) / LIST_SCALE) + 1)
        quantiser = Quantiser.fit(sample, lists)
        found = found.unionByName(written(
            _links(items.select("id", "hash", "label", "copies", "vector"), quantiser, cosine), "vector-links"))
    counts = found.groupBy("id", "hash").agg(F.sum("links").alias("links"))
    # rows of equal vectors meet at the smallest id among them
    classes = items.select("id", "hash", "check", "copies").join(counts, ["id", "hash"])
    roots = components(found, "id", "root")
    placed = classes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "hash", "check", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    return salted_join(plain.select("vec_id", "hash", "check"), placed, ["hash", "check"], 8, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("root", "vec_id"), F.lit(True)).alias("kept"))
