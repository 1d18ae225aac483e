"""Links and components of near-duplicate vectors against all pairs compared."""

import numpy as np
import pytest

from carebook.llm import vector_duplicates as module
from carebook.llm.vector_duplicates import vector_duplicates


def brute_force(vectors, labels, cosine=0.98):
    """Links and smallest reachable position of each vector, in the order given."""
    usable = np.array([v is not None and x is not None for v, x in zip(vectors, labels)])
    width = max((len(v) for v in vectors if v is not None), default=0)
    units = np.array([np.pad(np.array(v, float), (0, width - len(v))) if u else np.zeros(width) for v, u in zip(vectors, usable)])
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (units @ units.T >= cosine) & same
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        least = np.array([min([root[i], *root[linked[i]]]) for i in range(len(root))])
        if (least == root).all():
            return linked.sum(1), root
        root = least


@pytest.mark.parametrize("block,scale", [(16_384, 1), (40, 4)])
def test_links_equal_all_pairs(spark, monkeypatch, block, scale):
    monkeypatch.setattr(module, "LIST_SCALE", scale)
    monkeypatch.setattr(module, "BLOCK", block)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 12))
    near = base[draw.integers(0, 20, 400)] + draw.normal(size=(400, 12)) * draw.choice([0.02, 0.15, 0.2, 0.4], (400, 1))
    vectors = [*base.tolist(), *near.tolist(), *base[:3].repeat(40, axis=0).tolist(), (base[0] * 7).tolist()]
    labels = [int(x) for x in draw.integers(0, 2, len(vectors))]
    labels[5] = labels[70] = None
    vectors[6] = vectors[90] = None
    extra = [[0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] * 12, [1e200] * 12, [3e200] * 12, []]
    frame = spark.createDataFrame(
        [(i, v, x, 1, "x") for i, (v, x) in enumerate(zip([*vectors, *extra], [*labels, *[0] * 7]))] + [(None, base[0].tolist(), 0, 1, "x")],
        "vec_id long, embedding array<double>, label int, links int, hash string")
    rows = {r.vec_id: r for r in vector_duplicates(frame).collect()}
    links, roots = brute_force(vectors, labels)
    assert len(rows) == len(vectors) + 8
    assert [rows[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [rows[i].component_id for i in range(len(vectors))] == roots.tolist()
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())
    n = len(vectors)
    assert [rows[n + k].n_links for k in range(7)] == [0, 0, 0, 0, 1, 1, 0] and rows[n + 5].component_id == n + 4
    assert rows[None].n_links == 0 and rows[None].component_id is None


def test_table_and_empty_table(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = frame.orderBy("vec_id").collect()
    links, roots = brute_force([r.embedding for r in rows], [r.label for r in rows])
    got = vector_duplicates(frame).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(n, rows[k].vec_id) for n, k in zip(links.tolist(), roots)]
    assert vector_duplicates(frame.limit(0)).count() == 0
