"""Document quality: random-indexing word vectors, pooled per document, and a small network.

1. Every token (a run of letters and digits, or a run of punctuation) falls into one of ``WORDS``
   slots, and every slot has a sparse random index vector.  A word's vector is the sum of the
   index vectors of its neighbours over all documents, scaled to length one.
2. A document is the mean and the spread of its tokens' vectors, and their mean change from token
   to token.  Repetition shows as little spread or change, tables and symbols as a shifted mean.
3. A two-layer network turns them into a logit, fitted on a bounded sample of labelled documents.
4. A temperature, fitted on documents that the network has not seen, calibrates the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick, text_slices
from carebook.llm.shingles import TokenHasher

WORDS, SIZE = 1 << 14, 32
#: Words to each side that count as neighbours, and non-zero entries of an index vector.
REACH, ENTRIES = 2, 2
#: Labelled documents that the network is fitted on at most.
SAMPLE = 20_000
HIDDEN = 32
POOLED = 3 * SIZE
_PARTS = 16


def _slots(texts: list[bytes], hasher: TokenHasher) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hasher(texts)
    return (hashes >> np.uint64(50)).astype(np.int64), bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Position and sign of each slot's non-zero entries."""
    random = np.random.default_rng(5)
    return random.integers(0, SIZE, (ENTRIES, WORDS)), random.choice([-1.0, 1.0], (ENTRIES, WORDS))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of every word's context vector, in ``_PARTS`` rows."""
    hasher, (places, signs) = TokenHasher(punctuation=2), _index_vectors()
    total = np.zeros(WORDS * SIZE)
    # a task that runs again sends its share to the same place
    branch = TaskContext.get().partitionId() % 64
    for batch in batches:
        for _, texts in text_slices(batch.column(0), 4 << 20):
            slots, bounds = _slots(texts, hasher)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for step in range(1, REACH + 1):
                same = owner[step:] == owner[:-step]
                left, right = slots[:-step][same], slots[step:][same]
                for word, neighbour in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(word * SIZE + place[neighbour], sign[neighbour], WORDS * SIZE)
    if total.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_PARTS), pa.int32()), pa.array([branch] * _PARTS, pa.int32()),
             pa.array([x.astype(np.float32).tobytes() for x in np.split(total, _PARTS)], pa.binary())],
            ["part", "branch", "vectors"])


def _summed(keys: tuple, rows: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(x, np.float32) for x in rows["vectors"]], axis=0, dtype=np.float64)
    return pd.DataFrame({"part": [keys[0]], "vectors": [total.astype(np.float32).tobytes()]})


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors of all word slots over all documents: a table of fixed size.

    Tasks' sums are merged in two levels, so that no task reads the sums of all others.
    """
    schema = "part int, vectors binary"
    partial = pick(docs, text_col).mapInArrow(_contexts, "part int, branch int, vectors binary")
    merged = partial.groupBy("part", "branch").applyInPandas(_summed, schema).groupBy("part").applyInPandas(
        _summed, schema)
    vectors = np.zeros((_PARTS, WORDS * SIZE // _PARTS))
    for part, values in merged.collect():
        vectors[part] = np.frombuffer(values, np.float32)
    vectors = vectors.reshape(WORDS, SIZE)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray, hasher: TokenHasher) -> np.ndarray:
    """Mean, spread and mean change of the word vectors of each text; zeros for one without tokens."""
    slots, bounds = _slots(texts, hasher)
    sizes = np.diff(bounds)
    out = np.zeros((len(texts), POOLED), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        rows = vectors[slots]
        begins = bounds[:-1][full]
        mean = np.add.reduceat(rows, begins, axis=0) / sizes[full, None]
        steps = np.zeros_like(rows)
        np.abs(rows[1:] - rows[:-1], out=steps[1:])
        steps[begins] = 0
        change = np.add.reduceat(steps, begins, axis=0) / sizes[full, None]
        rows *= rows
        square = np.add.reduceat(rows, begins, axis=0) / sizes[full, None]
        out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), change])
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.center) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -60, 60)))

    def score(self, text: Column | str) -> Column:
        """Probability that a text is of good quality, from 0 to 1; null counts as empty."""
        model = self

        def scores(texts: pa.Array) -> pa.Array:
            hasher = TokenHasher(punctuation=2)
            parts = [model.probabilities(pooled(x, model.vectors, hasher)) for _, x in text_slices(texts)]
            return pa.array(np.concatenate(parts).astype(np.float64) if parts else [], pa.float64())

        return F.arrow_udf(scores, "double")(text)


def _fit_network(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 3000) -> QualityModel:
    """Adam on the logistic loss; a fifth of the rows is kept for the temperature."""
    random = np.random.default_rng(9)
    held = np.arange(len(labels)) % 5 == 0
    x, y = features[~held], labels[~held]
    if not len(x):
        x, y = features, labels
    center, scale = x.mean(0), x.std(0) + 1e-3
    model = QualityModel(vectors, center, scale, random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)),
                         np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), 0.0)
    moments = [[0.0, 0.0] for _ in range(4)]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(x), 256)
        inputs = (x[rows] - center) / scale
        hidden = np.maximum(inputs @ model.first + model.first_bias, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ model.second + model.second_bias, -60, 60))) - y[rows]) / len(rows)
        back = np.outer(error, model.second) * (hidden > 0)
        slopes = (inputs.T @ back + 1e-4 * model.first, back.sum(0), hidden.T @ error + 1e-4 * model.second, error.sum())
        for k, (name, slope) in enumerate(zip(("first", "first_bias", "second", "second_bias"), slopes)):
            moments[k][0] = 0.9 * moments[k][0] + 0.1 * slope
            moments[k][1] = 0.999 * moments[k][1] + 0.001 * slope**2
            move = moments[k][0] / (1 - 0.9**step) / (np.sqrt(moments[k][1] / (1 - 0.999**step)) + 1e-8)
            setattr(model, name, getattr(model, name) - 0.005 * (1 - step / (steps + 1)) * move)
    if held.any():
        logits, truth = model.logits(features[held]), labels[held]
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(
            0, np.where(truth > 0.5, -logits, logits) / t).mean()))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit word vectors on all documents and the network on at most ``sample`` labelled ones.

    The sample is the labelled ids that come first by hash.  Null labels and labels of unknown
    documents are ignored; of repeated labels the largest counts.  Without any usable label every
    text gets the probability one half.
    """
    vectors = word_vectors(docs, text_col)
    known = pick(labels, id_col, label_col).toDF("doc_id", "label").dropna().groupBy("doc_id").agg(
        F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("doc_id").cast("long")), "doc_id").limit(sample)
    hasher_class = TokenHasher

    def features(texts: pa.Array) -> pa.Array:
        hasher = hasher_class(punctuation=2)
        rows = [row.tobytes() for _, x in text_slices(texts) for row in pooled(x, vectors, hasher)]
        return pa.array(rows, pa.binary())

    # at most ``sample`` ids and numbers: small enough to send to every task
    rows = (pick(docs, id_col, text_col).toDF("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", F.arrow_udf(features, "binary")("text").alias("features")).collect())
    rows.sort(key=lambda row: (row.doc_id, row.features))
    if not rows:
        zero = np.zeros(POOLED)
        return QualityModel(vectors, zero, zero + 1, np.zeros((POOLED, 1)), np.zeros(1), np.zeros(1), 0.0)
    return _fit_network(vectors, np.array([np.frombuffer(row.features, np.float32) for row in rows], np.float64),
                        np.array([float(row.label) for row in rows]))
