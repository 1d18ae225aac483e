"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item hardly resembles a long document as a whole, so MinHash values are compared with
those of windows whose length follows the item's size.  Items are partitioned by shingle count
into classes up to 1, 2, 4, 8, ...; the windows of a class are two neighbouring blocks of that
many shingles each, so that one window holds any copy of an item whole.  An item's copy then
makes up at least a fifth of its window, and one of ``FUNCTIONS`` MinHash values agrees with a
probability above 0.9999.  Candidates are verified by exact containment: the share of the item's
distinct shingles that the document's text holds.

Words are runs of letters and digits in lower case; punctuation does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick, text_slices
from carebook.llm.shingles import TokenHasher, hash_functions, permuted, shared_count, shingle_sets, shingles

FUNCTIONS = 48
#: Items searched for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000

_FOUND = "doc_id long, item_id long, shared long, item_shingles long, containment double"


class _Index:
    """MinHash values of the items of one pass, by size class and function."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        sets = shingle_sets([(x or "").encode("utf-8", "surrogatepass") for x in texts], TokenHasher(punctuation=0))
        self.items = [(i, x) for i, x in zip(ids, sets) if len(x)]
        self.functions = hash_functions(FUNCTIONS, seed=3)
        classes: dict[int, list[int]] = {}
        for at, (_, x) in enumerate(self.items):
            classes.setdefault(int(len(x) - 1).bit_length(), []).append(at)
        self.values: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for level, members in classes.items():
            self.values[level] = []
            for function in self.functions:
                minima = np.array([permuted(self.items[at][1], function).min() for at in members], np.uint64)
                order = np.argsort(minima, kind="stable")
                self.values[level].append((minima[order], np.array(members)[order]))

    def candidates(self, values: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, first shingle, end shingle) of windows that share a MinHash value with an item."""
        found: set[tuple[int, int, int]] = set()
        for k, function in enumerate(self.functions):
            minima = permuted(values, function)
            for level in range(max(self.values, default=-1) + 1):
                if level:
                    minima = np.minimum.reduceat(minima, np.arange(0, len(minima), 2))
                if level not in self.values:
                    continue
                windows = np.minimum(minima, np.r_[minima[1:], minima[-1:]])
                known, members = self.values[level][k]
                low = np.searchsorted(known, windows)
                for at in np.flatnonzero(known[np.minimum(low, len(known) - 1)] == windows):
                    high = np.searchsorted(known, windows[at], side="right")
                    found.update((int(m), int(at) << level, int(at + 2) << level) for m in members[low[at] : high])
        return found


def _search(batches: Iterator[pa.RecordBatch], index: _Index, least: float) -> Iterator[pa.RecordBatch]:
    hasher = TokenHasher(punctuation=0)
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for start, texts in text_slices(batch.column(1)):
            values, bounds = shingles(*hasher(texts))
            if not len(values):
                continue
            pairs = set()
            for item, first, end in index.candidates(values):
                low = int(np.searchsorted(bounds, first, side="right")) - 1
                high = int(np.searchsorted(bounds, min(end, len(values)), side="left"))
                pairs.update((doc, item) for doc in range(low, high))
            rows = []
            sets: dict[int, np.ndarray] = {}
            for doc, item in sorted(pairs):
                if doc not in sets:
                    sets[doc] = np.unique(values[bounds[doc] : bounds[doc + 1]])
                item_id, wanted = index.items[item]
                shared = shared_count(sets[doc], wanted)
                if shared >= least * len(wanted):
                    rows.append((ids[start + doc], item_id, shared, len(wanted), shared / len(wanted)))
            if rows:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "item_id", "shared", "item_shingles", "containment"])


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``shared`` (distinct shingles found), ``item_shingles`` and
    ``containment`` (their ratio, at least ``least``).

    An item or document of fewer than five words has one shingle, its whole word sequence; null
    and empty texts have none and match nothing.  Repeated rows give repeated results; null ids
    stay null.  An empty benchmark gives an empty result.  The items, not the documents, pass
    through the driver, ``ITEMS_PER_PASS`` at a time.
    """
    plain = pick(docs, id_col, text_col).select(F.col(id_col).cast("long"), F.lower(text_col).alias("text"))
    wanted = pick(items, item_id_col, item_text_col).select(
        F.col(item_id_col).cast("long"), F.lower(item_text_col))
    ids: list[int] = []
    texts: list[str | None] = []

    def search() -> DataFrame:
        index = _Index(ids, texts)
        return plain.mapInArrow(lambda batches: _search(batches, index, least), _FOUND)

    passes = []
    for item_id, text in wanted.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        if len(ids) == ITEMS_PER_PASS:
            passes.append(search())
            ids, texts = [], []
    if ids or not passes:
        passes.append(search())
    return reduce(DataFrame.unionByName, passes)
