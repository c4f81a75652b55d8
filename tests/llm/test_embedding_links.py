"""Near embeddings against all cosines."""

from __future__ import annotations

import numpy as np

from recordfuse.llm import embedding_links
from recordfuse.llm.embedding_links import near_embeddings


def test_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "GROUP", 150)
    monkeypatch.setattr(embedding_links, "TILE", 64)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([c + rng.normal(size=(n, 16)) * s for c, n, s in zip(centres, [200, 90, *[9] * 10], [0.2, 0.4, *[0.3] * 10], strict=True)] + [rng.normal(size=(100, 16))])
    rows = [(i * 3, v.tolist()) for i, v in enumerate(x)]
    rows += [(1, None), (2, []), (4, [0.0] * 16), (5, [float("nan")] * 16), (7, [float("inf")] + [1.0] * 15), (8, [None] + [1.0] * 15), (10, [1.0, 2.0]), (13, [2.0, 4.1]), (14, [2.0, -1.0]), (16, [1.0]), (11, rows[3][1]), rows[5], (None, rows[0][1])]
    df = spark.createDataFrame([(i, v, "low") for i, v in rows], "vec_id long, embedding array<double>, root string").repartition(4)
    ids = np.array([i * 3 for i in range(len(x))] + [11])
    unit = np.concatenate((x, x[3:4]))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(near, label[None, :], 10**6).min(axis=1))
        if (new == label).all():
            break
        label = new
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), label, strict=True)}
    want |= {i: (0, i, True) for i in (1, 2, 4, 5, 7, 8, 14, 16)} | {10: (1, 10, True), 13: (1, 10, False)} | {None: (0, None, False)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_embeddings(df).collect()}
    assert got == want


def test_empty_table(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
