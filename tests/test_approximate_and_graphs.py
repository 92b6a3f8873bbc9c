"""Jobs without a SQL statement, checked against brute-force answers.

Sketch-based jobs are held to their stated error bounds; graph jobs are
compared with a union-find and a dense power iteration on the same edges.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadflow.plans import deltas, transfers
from squadflow.sources import tables

from .conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_delta_players_within_bounds(spark, folder):
    path = data_folder(folder)
    ids = [r.id for r in tables.roster_deltas(spark, path).select("id").collect()]
    n, exact = len(ids), Counter(ids)
    got = {r.id: r.rows_estimate for r in deltas.frequent_delta_players(spark, path).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.009 * n
        assert abs(est - exact[key]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_players_within_bounds(spark, folder):
    path = data_folder(folder)
    exact = {
        r.delta_date: (r.rows, r.players)
        for r in tables.roster_deltas(spark, path).groupBy("delta_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("players")
        ).collect()
    }
    got = deltas.approx_daily_active_players(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, players_ = exact[r.delta_date]
        assert r.rows == rows
        assert abs(r.players - players_) <= max(3, 0.08 * players_)


def _links(spark, path):
    return [(r.from_club, r.to_club) for r in transfers.club_links(spark, path).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    path = data_folder(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _links(spark, path):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        label = min(group)
        for node in group:
            expected[node] = (label, len(group))
    got = {r.club: (r.component, r.size) for r in transfers.transfer_graph_components(spark, path).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    path = data_folder("sf0.01")
    links = _links(spark, path)
    nodes = sorted({x for e in links for x in e})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in links:
        w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = score[out == 0].sum()
        flow = (score[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(nxt - score).sum() < 1e-12
        score = nxt
        if done:
            break
    got = {r.club: r.score for r in transfers.transfer_graph_rank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-6)
    for c in nodes:
        assert math.isclose(got[c], score[index[c]], abs_tol=1e-7)


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_similar_players_approx_recall(spark, folder):
    from squadflow.plans import sql_statement, similarity

    from .compare import duckdb_rows

    path = data_folder(folder)
    exact = duckdb_rows(path, sql_statement("similar_players_exact"))
    fifth = exact[exact.neighbour_rank == 5].set_index("id")["distance"].to_dict()
    got = similarity.similar_players_approx(spark, path).toPandas()
    skills = {
        r["id"]: np.array([r[s] for s in similarity.SKILLS], dtype=float)
        for r in similarity.good_players(spark, path).toPandas().to_dict("records")
    }
    for r in got.itertuples():
        true = float(np.sqrt(((skills[r.id] - skills[r.neighbour_id]) ** 2).sum()))
        assert math.isclose(r.distance, true, abs_tol=1e-9)
    found = 0
    for pid, radius in fifth.items():
        mine = got[got.id == pid]
        found += min(5, int((mine.distance <= radius + 1e-9).sum()))
    recall = found / (5 * len(fifth))
    assert recall >= 0.9, recall


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile_matches_pandas(spark, folder):
    import re

    from squadflow.plans import ingest

    path = data_folder(folder)
    raw = tables.roster_raw(spark, path)
    pdf = raw.toPandas()
    text = {n for n, t in raw.dtypes if t == "string"}
    got = {r.column_name: r for r in ingest.roster_column_profile(spark, path).collect()}
    assert list(got) and sorted(got) == sorted(raw.columns)
    for i, name in enumerate(raw.columns):
        col = pdf[name]
        present = col.dropna()
        r = got[name]
        assert r.ordinal == i + 1 and r.rows == len(col)
        assert r.nulls == int(col.isna().sum())
        assert r.distinct_values == present.astype(str if name in text else "int64").nunique()
        blanks = sum(1 for v in present if re.fullmatch(r"\s*", v)) if name in text else 0
        assert r.blanks == blanks
