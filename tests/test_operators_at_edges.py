"""Operators on made-up tables built to reach their edge paths."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from squadflow.operators import graph
from squadflow.operators.neighbors import knn_exact
from squadflow.operators.ranking import global_dense_rank, global_row_number
from squadflow.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds_on_a_long_tail(spark):
    # One dominant key, one at the support, one just under it, and thousands of distinct keys.
    keys = [1] * 2000 + [2] * 100 + [3] * 89 + list(range(1000, 1000 + 7811))
    random.Random(5).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(8)
    n = len(keys)
    got = {r.k: r.est for r in heavy_hitters(df, "k", 0.01, 0.001, "est").collect()}
    # Key 2 holds exactly 1% and must be found; key 3 holds 0.89%, under the 0.9% floor.
    assert set(got) == {1, 2}
    exact = {1: 2000, 2: 100, 3: 89}
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_global_numbering_over_many_partitions(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 300)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, score int").repartition(13)
    numbered = global_row_number(df, [F.desc("score"), F.asc("id")], "n", partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.n, r.id) for r in numbered) == [(i + 1, r[0]) for i, r in enumerate(expected)]
    ranks = {r.id: r.rank for r in global_dense_rank(df, "score").collect()}
    levels = sorted({s for _, s in rows}, reverse=True)
    assert all(ranks[i] == levels.index(s) + 1 for i, s in rows)


def test_exact_neighbours_with_duplicates_and_an_outlier(spark):
    # Made-up points: clusters, exact duplicates and one isolated point far from the rest.
    rng = random.Random(3)
    cols = [f"f{i}" for i in range(6)]
    points = []
    for pid in range(300):
        centre = (pid % 4) * 40
        points.append((pid, *[centre + rng.randint(0, 9) for _ in cols]))
    points += [(300 + i, *points[i][1:]) for i in range(20)]
    points.append((999, *[500] * len(cols)))
    df = spark.createDataFrame(points, ", ".join(["id long"] + [f"{c} int" for c in cols]))
    got = {(r.id, r.neighbour_rank): (r.neighbour_id, r.distance) for r in knn_exact(df, "id", cols, 5).collect()}
    for p in points:
        others = sorted(
            (sum((a - b) ** 2 for a, b in zip(p[1:], q[1:])), q[0]) for q in points if q[0] != p[0]
        )[:5]
        for rank, (d2, qid) in enumerate(others, start=1):
            assert got[(p[0], rank)][0] == qid
            assert math.isclose(got[(p[0], rank)][1], math.sqrt(d2))
    assert len(got) == 5 * len(points)


def test_pagerank_rounds_do_not_broadcast_the_scores(spark, monkeypatch):
    plans, stored_at = [], graph.stored_at

    def watched(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored_at(df, label)

    monkeypatch.setattr(graph, "stored_at", watched)
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "u string, v string")
    scores = {r.node: r.score for r in graph.pagerank(edges, "u", "v", tol=0.1).collect()}
    assert scores["a"] > scores["b"] > scores["c"]
    assert plans and not any("Broadcast" in plan for plan in plans)
