"""What each filter of a chain removes, for every order in which the filters can be applied.

A row's failures are one bit mask, so a table shrinks to one cell for each mask.  A walk over all
subsets of filters in Gray-code order switches one filter at a time: every cell counts how many
active filters it fails, and the running survivors change only by cells whose count leaves or
returns to zero.  The survivors of all subsets are kept; any step of any order is the difference
between two of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.llm.columns import pick

#: Character class of white space between words.
SPACE = r"\x20\x09-\x0D"
#: Conditions on a text alone; a repeated text is the fifth filter.
TEXT_FILTERS = "ABCD"
REPEAT_FILTER = "E"

STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of ``TEXT_FILTERS``.

    A: under 100 words.  B: under 80 distinct words in 100.  C: over 10 capitals A-Z in 100
    characters.  D: one of the characters ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]


def document_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (language) and ``mask``: bit k is set if filter k fails.

    The filters are ``TEXT_FILTERS`` and ``REPEAT_FILTER``, which fails for texts that a smaller
    ``doc_id`` has too.  Returns ``n``, and how many of these documents are labelled ``good``
    (quality 1) and ``toxic``.

    Null texts count as empty and null languages as ''.  Rows that share a text and its smallest id
    all pass the repeat filter.  Rows with a null id come before all others.  A document with
    several rows of labels is good or toxic if one of them says so.
    """
    texts = pick(docs, "doc_id", "text", "lang").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col("text")))]
    masked = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_id"), sum(bits, F.lit(0)).alias("mask"))
    marks = pick(labels, "doc_id", "quality", "toxic").where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    same = ["text_id", "part", "mask", "good", "toxic"]
    rows = masked.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).groupBy("doc_id", *same).agg(
        F.count("*").alias("rows"))

    # copies are counted before they meet: the window sees one row for each text, part and label
    copies = rows.groupBy(*same).agg(F.sum("rows").alias("n"), F.min(F.struct("doc_id", "rows")).alias("first"))
    least = F.min(F.struct("first.doc_id")).over(Window.partitionBy("text_id"))
    passing = F.when(F.col("first.doc_id").eqNullSafe(F.col("least.doc_id")), F.col("first.rows")).otherwise(0)
    split = copies.withColumn("least", least).withColumn("passing", passing)
    repeated = 1 << len(TEXT_FILTERS)
    cells = split.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("passing").alias("n")),
        F.struct((F.col("mask") + repeated).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))).alias("cell"))
    return cells.select("part", "good", "toxic", "cell.*").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Rows that pass all filters of each subset; row s of the result is for the subset with bits s.

    ``counts`` has a row for each cell of ``masks`` and a column for each thing counted.
    """
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    failing = np.zeros(len(masks), np.int64)
    left, active = counts.sum(axis=0), 0
    states[0] = left
    for step in range(1, 1 << n_filters):
        toggled = (step & -step).bit_length() - 1  # the bit in which consecutive Gray codes differ
        active ^= 1 << toggled
        hit = (masks >> toggled) & 1 == 1
        if active >> toggled & 1:
            left = left - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def _steps(masks: np.ndarray, counts: np.ndarray, names: str) -> Iterator[tuple]:
    """Order, step and ``STEP_COLUMNS`` for every step of every order of the filters."""
    size = len(names)
    states = survivors(masks, counts, size)
    everything = (1 << size) - 1
    failing = [int(states[0, 0] - states[1 << k, 0]) for k in range(size)]
    only = [int(states[everything ^ (1 << k), 0] - states[everything, 0]) for k in range(size)]
    # a filter removes the same after the same filters, in whatever order these came
    shares = [sum(int(states[s, 0] - states[s | 1 << k, 0]) * math.factorial(s.bit_count())
                  * math.factorial(size - 1 - s.bit_count()) for s in range(1 << size) if not s >> k & 1)
              for k in range(size)]
    for order in permutations(range(size)):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed, good, toxic = (int(x) for x in states[before] - states[after])
            yield ("".join(names[i] for i in order), step, int(states[after, 0]), removed, failing[k] - removed,
                   only[k], good, toxic, shares[k])
            before = after


def audit_filters(cells: DataFrame, names: Sequence[str] = TEXT_FILTERS + REPEAT_FILTER) -> DataFrame:
    """Effect of each step of every order of the filters, for each ``part``.

    ``cells`` holds ``part``, ``mask``, ``n``, ``good`` and ``toxic``; ``names`` has one letter for
    each bit of the mask.  Returns ``part``, ``filter_order``, ``step`` (from 1) and counts:
    ``kept`` after the step; ``removed`` in it; ``redundant``, failing its filter but removed before;
    ``unique_fails``, failing no other filter; ``good_lost`` and ``toxic_lost``, of those removed; and
    ``shapley``, removed by its filter over all orders.  A part without cells has no rows.
    """
    names = "".join(names)

    def walk(part: pd.DataFrame) -> pd.DataFrame:
        rows = _steps(part["mask"].to_numpy(), part[["n", "good", "toxic"]].to_numpy(np.int64), names)
        out = pd.DataFrame(rows, columns=["filter_order", "step", *STEP_COLUMNS])
        out.insert(0, "part", part["part"].iloc[0])
        return out

    counts = ", ".join(f"{c} long" for c in STEP_COLUMNS)
    return cells.groupBy("part").applyInPandas(walk, f"part string, filter_order string, step int, {counts}")
