"""The embedding join, against all pairs over small rows made up for the tests."""

from __future__ import annotations

import numpy as np

from driftwatch.llm import embeddings


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 20)
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    table = np.concatenate([centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 8)) * 0.12, np.repeat(centres[:1], 40, axis=0)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(table)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0] + [None] * 7, [float("inf")] * 8, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, table[0].tolist(), None)]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.arange(190)[:, None] % 2 == np.arange(190) % 2)
    component = np.arange(190)
    for _ in range(190):
        component = np.where(near, component, 10**6).min(axis=1)
    assert [found[i]["n_links"] for i in range(190)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(190)] == component.tolist()
    for i in [*range(1000, 1006), 2000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_vectors_go_to_few_cells_and_miss_no_partner():
    rng = np.random.default_rng(2)
    units = rng.normal(size=(3000, 32))
    units[1500:] = units[:1500] + rng.normal(size=(1500, 32)) * 0.03
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    radius = np.sqrt(2 - 2 * 0.98)
    nearest, reached = embeddings.reachable_cells(units, units[rng.choice(3000, 128, replace=False)], radius)
    a, b = np.nonzero(units @ units.T >= 0.98)
    assert len(a) > 5000 and reached[a, nearest[b]].all()
    assert reached.mean() < 0.6
