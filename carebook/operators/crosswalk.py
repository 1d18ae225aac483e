"""One key for each person over the spellings of their name in all sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.functions.text import strip_ws

#: The source that the others' names have to meet.
ANCHOR = "timecards"


def person_key(name: Column) -> Column:
    """The name in lower case with single spaces, without single letters between the first and the last word."""
    words = F.split(F.lower(strip_ws(name)), r"(?U)\s+")
    kept = F.filter(words, lambda word, i: (i == 0) | (i == F.size(words) - 1) | ~word.rlike(r"^\p{L}\.?\z"))
    return F.array_join(kept, " ")


def staff_name_crosswalk(names: Mapping[str, DataFrame]) -> DataFrame:
    """Every spelling in every source with its ``person_key``, how often it is used and how it meets the timecards.

    ``names`` holds one frame with a ``stored_name`` for each source.  Null and blank names are left out.
    ``timecard_match`` is ``exact``, ``variant`` (another spelling of the same person) or ``none``.  Names
    are counted per source first, so the windows see each spelling once.
    """
    sources = [frame.select(F.lit(source).alias("source"), "stored_name") for source, frame in names.items()]
    rows = sources[0]
    for other in sources[1:]:
        rows = rows.unionByName(other)
    spellings = rows.where(F.length(strip_ws("stored_name")) > 0).groupBy("source", "stored_name").agg(
        F.count("*").alias("uses")).withColumn("person_key", person_key(F.col("stored_name")))

    def anchored(column: str) -> Column:
        return F.max(F.col("source") == ANCHOR).over(Window.partitionBy(column))

    match = F.when(anchored("stored_name"), "exact").when(anchored("person_key"), "variant").otherwise("none")
    return spellings.select("source", "stored_name", "person_key", "uses", match.alias("timecard_match"))
