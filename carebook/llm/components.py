"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.session import fresh_path


def _written(edges: DataFrame) -> DataFrame:
    """The edges, written to the shared folder and read again, so that lineage stays short."""
    spark = edges.sparkSession
    path = fresh_path(spark, "component-edges")
    edges.write.parquet(path)
    return spark.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or to itself)."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root <> least").select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node but the roots.

    ``links`` holds pairs of long ids; their direction and repeats do not matter.  A node without
    links, or linked only with itself, has no row.  The number of steps grows with the logarithm
    of the size of the largest component.
    """
    edges = _written(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    state = _state(edges)
    while state[0]:
        edges = _written(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges
