"""Near-duplicate vectors on a small table, against all pairs."""

from __future__ import annotations

import numpy as np

from perkflow.llm.vectors import near_vectors


def test_near_vectors(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(300, 16))
    x[100:160] = x[7] + r.normal(size=(60, 16)) * 0.08  # a large group of near copies
    x[160:170] = x[3]
    rows = [(i, v.tolist(), i % 2 if i < 100 else 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(310, x[3].tolist(), None)]
    got = {v.vec_id: (v.n_links, v.component_id, v.kept) for v in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:300]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(links, component, 300).min(1))
    want = {i: (int(links[i].sum()), int(component[i]), component[i] == i) for i in range(300)}
    assert got == want | {i: (0, i, True) for i in [*range(300, 306), 310]}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
