"""Near-duplicate vectors, and the graph that finds them, against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from squadflow.llm import vector_dedup
from squadflow.llm.small_world import _walk, build, search


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_searches_find_every_vector_by_a_noisy_copy():
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(5000, 32))).astype(np.float32)
    vectors[1000:1400] = unit(vectors[7] + 0.01 * rng.normal(size=(400, 32)))
    layers = build(vectors, 0.95)
    home = layers[-1].home
    assert len(layers) == 2 and len(set(home[1000:1400])) <= 3
    found, _ = search(vectors, layers, unit(vectors + 0.02 * rng.normal(size=vectors.shape)).astype(np.float32), 48)
    assert (found == home[:, None]).any(axis=1).mean() >= 0.97


def test_a_search_meets_each_vector_once():
    # The first two nodes opened share all their neighbours, and name some twice.
    vectors = unit(np.random.default_rng(4).normal(size=(40, 8))).astype(np.float32)
    links = np.full((41, 16), 40)
    links[0, :2], links[1:, :13] = [1, 2], np.r_[np.arange(3, 15), 3]
    links[14, :16], links[40] = np.arange(15, 31), 40
    ids, sims = _walk(vectors, links, vectors[[5, 20]], np.array([0, 0]), 35)
    for found, close, query in zip(ids, sims, vectors[[5, 20]]):
        met = found[found < 40]
        assert sorted(met) == list(range(31)) and np.allclose(close[found < 40], vectors[met] @ query, atol=1e-6)


@pytest.mark.parametrize("shard", [200, 16_384])
def test_near_vectors_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_dedup, "SHARD", shard)
    monkeypatch.setattr(vector_dedup, "QUERIES", 2 * shard)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 12))
    vectors[100:220] = vectors[0] + 0.25 * rng.normal(size=(120, 12))  # many lie on both sides of the threshold
    vectors[300:310] = vectors[299]
    vectors[310] = 3 * vectors[299]
    rows = [(i * 3 - 50, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0], [2.0]]
    rows += [(5000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert len(got) == len(rows)

    similar = unit(vectors) @ unit(vectors).T >= 0.95
    reach = similar.copy()
    for _ in range(10):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    for i in range(500):
        r = got[i * 3 - 50]
        assert (r.n_links, r.component_id) == (similar[i].sum() - 1, np.flatnonzero(reach[i])[0] * 3 - 50)
        assert r.kept == (r.component_id == r.vec_id)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(5000, 5005))
    assert got[5006].component_id == 5005 and got[5005].n_links == 1
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
