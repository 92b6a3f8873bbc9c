"""The search for neighbours against all distances, on random points made up for the tests."""

from __future__ import annotations

import numpy as np

from squadflow.operators import neighbors


def searched(monkeypatch, points: np.ndarray, reach: float) -> tuple[dict, int]:
    """Each point's five neighbours, and how many distances were computed in full."""
    compared, closest = [], neighbors._closest

    def counted(who, *rest):
        compared.append(len(who))
        return closest(who, *rest)

    monkeypatch.setattr(neighbors, "_closest", counted)
    ids = np.arange(len(points))
    found = neighbors.search(ids, points, ids, points, 5, reach).sort_values(["id", "square", "neighbour"])
    return found.groupby("id")["neighbour"].apply(list).to_dict(), sum(compared)


def nearest(points: np.ndarray) -> dict:
    squares = ((points[:, None] - points[None]) ** 2).sum(2)
    np.fill_diagonal(squares, np.inf)
    return {i: np.lexsort((np.arange(len(points)), row))[:5].tolist() for i, row in enumerate(squares)}


def test_few_distances_are_computed_in_full(monkeypatch):
    points = np.random.default_rng(3).normal(1000, 10, (2000, 6))
    points[50:60] = points[49]
    found, compared = searched(monkeypatch, points, 1.0)
    assert found == nearest(points) and compared < 0.1 * len(points) ** 2


def test_approximate_search_finds_nearly_all(monkeypatch):
    points = np.random.default_rng(4).integers(1, 100, (2000, 8)).astype(float)
    found, compared = searched(monkeypatch, points, neighbors.APPROXIMATE_REACH)
    hits = sum(len(set(found[i]) & set(expected)) for i, expected in nearest(points).items())
    assert hits >= 0.9 * 5 * len(points) and compared < 0.1 * len(points) ** 2


def test_approximate_search_asks_other_cells_but_compares_few_points(spark, monkeypatch):
    # Points spread widely in two directions and little in ten others.
    spread = np.r_[np.full(2, 300.0), np.full(10, 5.0)]
    points = np.random.default_rng(5).normal(0, 1, (3000, 12)) * spread
    points[:40] = points[40]
    names = [f"f{i}" for i in range(12)]
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], ["id", *names])
    monkeypatch.setattr(neighbors, "CELL", 300)
    asked, answers = [], neighbors._found

    def counted(pool, questions, *rest):
        parts = questions.groupBy("cell").count().join(pool.groupBy("cell").count().withColumnRenamed("count", "points"), "cell")
        asked.append(sum(r["count"] * r["points"] for r in parts.collect()))
        return answers(pool, questions, *rest)

    monkeypatch.setattr(neighbors, "_found", counted)
    rows = neighbors.knn_approx(table, "id", names, 5).collect()
    assert len({(r.id, r.neighbour_rank) for r in rows}) == len(rows) == 5 * len(points)
    fifth = {i: np.sort(((points - points[i]) ** 2).sum(1))[5] ** 0.5 for i in range(len(points))}
    assert sum(r.distance <= fifth[r.id] + 1e-6 for r in rows) >= 0.95 * len(rows)
    assert len(asked) == 2 and sum(asked) < 0.5 * len(points) ** 2


def test_exact_search_in_cells_finds_all_but_asks_only_near_cells(spark, monkeypatch):
    # Points spread widely in two directions and little in four others; many are equal, on both sides of a cell's edge.
    points = np.random.default_rng(6).normal(0, 1, (1500, 6)) * np.r_[np.full(2, 300.0), np.full(4, 5.0)]
    points[::5] = points[0]
    names = [f"f{i}" for i in range(6)]
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], ["id", *names])
    monkeypatch.setattr(neighbors, "CHUNK", 150)
    asked, answers = [], neighbors._found

    def counted(pool, questions, *rest):
        parts = questions.groupBy("cell").count().join(pool.groupBy("cell").count().withColumnRenamed("count", "points"), "cell")
        asked.append(sum(r["count"] * r["points"] for r in parts.collect()))
        return answers(pool, questions, *rest)

    monkeypatch.setattr(neighbors, "_found", counted)
    found = {}
    for r in sorted(neighbors.knn_exact(table, "id", names, 5).collect(), key=lambda r: r.neighbour_rank):
        found.setdefault(r.id, []).append(r.neighbour_id)
    assert found == nearest(points) and sum(asked) < 0.5 * len(points) ** 2
