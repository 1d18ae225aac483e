"""Vector codes against plain k-means that compares every part with every entry in every round."""

import hashlib

import numpy as np
import pytest

from carebook.llm import jobs
from carebook.llm.vector_codes import compress_vectors


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and final entries of (id, vector) rows in id order."""
    whole = np.array([[int(np.floor(4096 * float(x))) for x in v] for _, v in rows], dtype=np.int64)
    codes, error, final = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for left in range(rounds, -1, -1):
            squares = ((part[:, None] - book) ** 2).sum(2)
            code = squares.argmin(1)
            for entry in range(len(book)) if left else ():
                if (code == entry).any():
                    book[entry] = part[code == entry].sum(0) // (code == entry).sum()
        codes.append(code)
        error = error + squares.min(1)
        final += book.ravel().tolist()
    return np.array(codes).T, error, final


@pytest.mark.parametrize("count", [3, 700])
def test_codes_equal_plain_rounds(spark, count):
    draw = np.random.default_rng(count)
    centres = draw.normal(size=(30, 16)) * draw.choice([0.001, 1, 40], (30, 1))
    vectors = (centres[draw.integers(0, 30, count)] + draw.normal(size=(count, 16)) * draw.choice([0, 0.05, 1], (count, 1))).tolist()
    rows = sorted(zip(draw.permutation(5000)[:count].tolist(), vectors))
    bad = [(-1, None), (-2, [float("nan")] * 16), (-3, [None] * 16), (-4, [float("-inf")] * 16)]
    frame = spark.createDataFrame([(i, v, None, "x", 5) for i, v in [*rows, *bad]],
                                  "vec_id long, embedding array<double>, label int, code string, error int").repartition(5)
    coded, books = compress_vectors(frame)
    codes, error, final = plain_codes(rows)
    got = coded.orderBy("vec_id").collect()
    assert [(r.vec_id, list(r.code), r.error) for r in got] == [
        (i, c, e) for (i, _), c, e in zip(rows, codes.tolist(), error.tolist())]
    assert books.digest() == hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()
    scaled = np.floor(4096 * np.array(rows[0][1]))
    assert ((books.decode(bytes(got[0].code)) - scaled) ** 2).sum() == got[0].error


def test_label_totals_over_a_table_with_nulls(spark, odd_dir):
    rows = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").orderBy("vec_id").collect() if r.embedding is not None]
    codes, error, final = plain_codes([(r.vec_id, r.embedding) for r in rows])
    totals = {}
    for r, e in zip(rows, error.tolist()):
        totals[r.label] = totals.get(r.label, 0) + e
    digest = hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()
    got = jobs.vector_codes(spark, odd_dir).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [
        (r.vec_id, bytes(c).hex(), e, totals[r.label], digest) for r, c, e in zip(rows, codes.astype(np.uint8), error.tolist())]


def test_no_vectors_and_too_large_ones(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert compress_vectors(spark.createDataFrame([(1, None, 1)], schema))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e300] * 8, 1)], schema))
