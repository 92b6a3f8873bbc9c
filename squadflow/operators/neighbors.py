"""Nearest neighbours in Euclidean space, in blocks of vectorised distances.

Points are dealt into cells around sampled centres, along the few directions in which they vary most.
No two points are nearer to each other than they are along these directions.  Each query searches its own
cell first, and then only the cells that are near enough to hold nearer points.

The points of a cell are dealt into chunks and its queries into blocks, both of bounded size, and a task searches
one chunk for one block.  There, both are grouped around centres again.  A group of queries visits the groups
of points from near to far and skips those that can't hold a nearer neighbour.  The chunks' answers are merged
per query.  The approximate search also skips cells and groups that could hold nearer neighbours, but hardly do.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadflow.session import stored

CHUNK = 40_000  # points, and queries, in a task
CELL = 20_000  # points in a cell of the approximate search, on average; those of the exact one have CHUNK
SAMPLE = 4_000  # points from which directions and cells are chosen
CENTRES = 64
TOGETHER = 512  # queries, of one group, that are compared at once
STEP = 8_192  # points that they are compared with at once, about
ROUNDING = 1e-5  # above the error of a single-precision product, as a share of the squares in it

# The approximate search skips groups beyond this share of the distance that could still matter, or beyond
# the share within which so many of the sampled points' neighbours lie.
APPROXIMATE_REACH = 0.5
WITHIN_REACH = 0.9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows; exact for whole numbers of moderate size."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


def main_directions(points: np.ndarray) -> np.ndarray:
    """The directions in which points vary more than on average, as columns."""
    away = points - points.mean(axis=0)
    spread, directions = np.linalg.eigh(away.T @ away)
    return directions[:, spread >= spread.mean()]


def _groups(points: np.ndarray, centres: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The rows nearest to each centre, and the distance of the farthest of them."""
    squares = _squares(points, centres)
    nearest = squares.argmin(axis=1)
    rows = [np.flatnonzero(nearest == c) for c in range(len(centres))]
    return rows, np.array([np.sqrt(squares[r, c].max()) if len(r) else 0.0 for c, r in enumerate(rows)])


def _gaps(points: np.ndarray, groups: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """How far each query is at least from each group of points: its distance from the box that holds them."""
    squares = np.zeros((len(queries), len(groups)))
    for along, asked in zip(points.T, queries.T[:, :, None]):
        low = np.array([along[g].min(initial=np.inf) for g in groups])
        high = np.array([along[g].max(initial=-np.inf) for g in groups])
        beyond = np.clip(asked, low, high)
        beyond -= asked
        beyond *= beyond
        squares += beyond
    return np.maximum(np.sqrt(squares) - 1e-9 * (1 + np.abs(queries).max(initial=0)), 0)


def _closest(who: np.ndarray, ids: np.ndarray, squares: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows (query, id, square), the k with the smallest squares of each query, ties to the smaller id."""
    order = np.lexsort((ids, squares, who))
    who, ids, squares = who[order], ids[order], squares[order]
    first = np.flatnonzero(np.r_[True, who[1:] != who[:-1]][: len(who)])
    place = np.arange(len(who)) - np.repeat(first, np.diff(np.r_[first, len(who)]))
    return who[place < k], ids[place < k], squares[place < k]


def search(
    ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float = 1.0,
    axes: np.ndarray | None = None, within: np.ndarray | None = None,
) -> pd.DataFrame:
    """(id, neighbour, square) of the k points nearest to each query, other ids only, ties to the smaller id.

    One matrix product in single precision tells which points can be among a query's k nearest so far.  Only
    their distances are then computed in full.  Groups are told apart along ``axes``; a search with the whole
    ``reach`` takes the points' main directions by default.  Of each query, only points up to the square ``within`` are wanted.
    """
    if axes is None and reach == 1:
        axes = main_directions(points)
    placed, asked_at = (points, queries) if axes is None else (points @ axes, queries @ axes)
    centres = placed[np.linspace(0, len(points) - 1, min(CENTRES, len(points)), dtype=int)]
    members, radii = _groups(placed, centres)
    around = asked_at[np.linspace(0, len(queries) - 1, min(CENTRES, len(queries)), dtype=int)] if reach == 1 else centres
    askers, _ = _groups(asked_at, around)
    between = np.sqrt(_squares(around, centres))
    # No point is nearer than the box around its group, nor than the group's centre less its radius.
    if reach == 1:
        away = _gaps(placed, members, asked_at)
    else:
        away = np.maximum(np.sqrt(_squares(asked_at, centres)) - radii - 1e-6, 0)
    # The product of a query's row and a point's row is half their squared distance, less half the query's square.
    middle = points.mean(axis=0)
    near, far = points - middle, queries - middle
    halves, own = (near * near).sum(1) / 2, (far * far).sum(1) / 2
    rough = np.hstack((-near, halves[:, None])).astype(np.float32)
    asked = np.hstack((far, np.ones((len(far), 1)))).astype(np.float32)
    slack = ROUNDING * (own + halves.max())
    del near, far
    sizes, found = np.array([len(m) for m in members]), []
    for g, rows in ((g, group[at : at + TOGETHER]) for g, group in enumerate(askers) for at in range(0, len(group), TOGETHER)):
        who, others, squares = np.zeros(0, dtype=np.int64), ids[:0], np.zeros(0)
        mine, margin, base = asked[rows], slack[rows], slack[rows] - own[rows]
        # The square of each query's k-th neighbour so far.
        last = np.full(len(rows), np.inf) if within is None else within[rows]
        least = away[rows]
        order = np.lexsort((between[g], least.min(axis=0)))
        order, some = order[sizes[order] > 0], TOGETHER
        while len(order):
            # Few points first, to know soon how near the others must be.
            groups = max(1, np.searchsorted(np.cumsum(sizes[order]), some, side="right"))
            now, order, some = order[:groups], order[groups:], min(4 * some, STEP)
            wanted = least[:, now] <= reach * np.sqrt(last)[:, None]
            close, now = np.flatnonzero(wanted.any(axis=1)), now[wanted.any(axis=0)]
            if not len(close):
                continue
            near_by = np.concatenate([members[c] for c in now])
            product = mine[close] @ rough[near_by].T
            limit = (last / 2 + base)[close]
            if len(near_by) > k + 1 and np.isinf(limit).any():
                # One of k + 1 points may be the query itself.
                limit = np.minimum(limit, np.partition(product, k, axis=1)[:, k] + 2 * margin[close])
            at, point = np.divmod(np.flatnonzero(product <= limit.astype(np.float32)[:, None]), len(near_by))
            at, point = close[at], near_by[point]
            other = ids[point] != query_ids[rows[at]]
            at, point = at[other], point[other]
            if not len(at):
                continue
            apart = queries[rows[at]] - points[point]
            who, others, squares = _closest(
                np.concatenate((who, at)), np.concatenate((others, ids[point])), np.concatenate((squares, (apart * apart).sum(1))), k
            )
            full = np.flatnonzero(np.bincount(who, minlength=len(rows)) == k)
            last[full] = squares[np.searchsorted(who, full, side="right") - 1]
        found.append(pd.DataFrame({"id": query_ids[rows[who]], "neighbour": others, "square": squares}))
    return pd.concat(found)


def _vectors(points: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    vectors = points.select(F.col(id_col).alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("v"))
    return stored(vectors, "neighbours")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def _found(pool: DataFrame, asked: DataFrame, k: int, reach: float = 1.0, axes: np.ndarray | None = None) -> DataFrame:
    """(id, neighbour, square) of the k points nearest to each query in each chunk of the cells it asks.

    ``pool`` has cell, id and v; ``asked`` has them too, and may have ``within`` (see ``search``).
    """
    count = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))
    parts = F.broadcast(count(pool, "chunks").join(count(asked, "blocks"), "cell"))

    def dealt(rows: DataFrame, own: str, every: str) -> DataFrame:
        rows = rows.join(parts, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
        rows = rows.withColumn(every, F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1))).drop("chunks", "blocks")
        # New names tell apart the columns of points and queries, which may come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns])

    def answer(rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or questions.empty:
            return pd.DataFrame({"id": [], "neighbour": [], "square": []})
        within = questions["within"].to_numpy() if "within" in questions else None
        return search(
            rows["id"].to_numpy(), _matrix(rows["v"]), questions["id"].to_numpy(), _matrix(questions["v"]), k, reach, axes, within
        )

    key, kind = ("cell", "chunk", "block"), dict(pool.dtypes)["id"]
    return dealt(pool, "chunk", "block").groupBy(*key).cogroup(dealt(asked, "block", "chunk").groupBy(*key)).applyInPandas(
        answer, f"id {kind}, neighbour {kind}, square double"
    )


def _ranked(near: DataFrame, id_col: str, k: int, out_id: str) -> DataFrame:
    nearest = Window.partitionBy("id").orderBy("square", "neighbour")
    return near.withColumn("neighbour_rank", F.row_number().over(nearest)).where(F.col("neighbour_rank") <= k).select(
        F.col("id").alias(id_col), "neighbour_rank", F.col("neighbour").alias(out_id), F.sqrt("square").alias("distance")
    )


def leading_axes(sample: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """The main directions of a sample of points, and the reach for an approximate search along them."""
    axes = main_directions(sample)
    some = sample[: SAMPLE // 4]
    squares = _squares(some, sample)
    np.fill_diagonal(squares, np.inf)
    near = np.argsort(squares, axis=1)[:, : min(k, len(sample) - 1)]
    apart = some[:, None] - sample[near]
    whole, along = (apart**2).sum(2), ((apart @ axes) ** 2).sum(2)
    shares = np.sqrt(along[whole > 0] / whole[whole > 0])
    return axes, max(APPROXIMATE_REACH, float(np.quantile(shares, WITHIN_REACH)) if len(shares) else 1.0)


def _sample(vectors: DataFrame) -> np.ndarray:
    return _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["v"])


def _by_cells(vectors: DataFrame, k: int, centres: np.ndarray, axes: np.ndarray, reach: float) -> DataFrame:
    """As ``_found``, with each point in the cell of the nearest of ``centres``, which lie along ``axes``."""
    between = np.sqrt(_squares(centres, centres))

    @F.pandas_udf("int")
    def nearest(rows: pd.Series) -> pd.Series:
        return pd.Series(_squares(_matrix(rows) @ axes, centres).argmin(axis=1))

    @F.pandas_udf("array<int>")
    def near_by(rows: pd.Series, cells: pd.Series, within: pd.Series) -> pd.Series:
        """The other cells that are near enough to each query."""
        placed, own = _matrix(rows) @ axes, cells.to_numpy()
        squares = _squares(placed, centres)
        # Half way between two centres, one cell ends and the other begins.
        beyond = squares - squares[np.arange(len(own)), own][:, None]
        far = reach * np.sqrt(within.to_numpy())[:, None]
        near = beyond <= 2 * far * between[own] + np.maximum(1e-6, 1e-12 * (placed * placed).sum(1))[:, None]
        near[np.arange(len(own)), own] = False
        return pd.Series([np.flatnonzero(row) for row in near])

    settled = stored(vectors.withColumn("cell", nearest("v")), "neighbour-cells")
    near = _found(settled, settled, k, reach, axes)
    if len(centres) > 1:
        near = stored(near, "neighbours")
        last = near.groupBy("id").agg(F.max("square").alias("within"), F.count("*").alias("found")).where(F.col("found") >= k)
        asked = settled.join(last.drop("found"), "id", "left").fillna(float("inf"), "within")
        asked = stored(asked.withColumn("cell", F.explode(near_by("v", "cell", "within"))), "neighbour-visits")
        near = near.unionByName(_found(settled, asked, k, reach, axes))
    return near


def knn_exact(points: DataFrame, id_col: str, features: Sequence[str], k: int, out_id: str = "neighbour_id") -> DataFrame:
    """The k nearest other points of every point (Euclidean), ties to the smaller id.

    Ids must be distinct.  Returns (id, neighbour_rank, neighbour, distance);
    points with fewer than k others get them all.
    """
    vectors = _vectors(points, id_col, features)
    count = vectors.count()
    if count <= CHUNK:
        return _ranked(_found(*[vectors.withColumn("cell", F.lit(0))] * 2, k), id_col, k, out_id)
    sample = _sample(vectors)
    axes = main_directions(sample)
    centres = np.unique(sample[: count // CHUNK + 1] @ axes, axis=0)
    return _ranked(_by_cells(vectors, k, centres, axes, 1.0), id_col, k, out_id)


def knn_approx(points: DataFrame, id_col: str, features: Sequence[str], k: int, out_id: str = "neighbour_id") -> DataFrame:
    """As ``knn_exact``, but a neighbour may be missed if nearer cells or groups of points gave k others.

    Whoever is missed is farther away than ``APPROXIMATE_REACH`` times the last neighbour returned.
    """
    vectors = _vectors(points, id_col, features)
    sample = _sample(vectors)
    if len(sample) < 2:
        return _ranked(_found(*[vectors.withColumn("cell", F.lit(0))] * 2, k), id_col, k, out_id)
    axes, reach = leading_axes(sample, k)
    centres = np.unique(sample[: vectors.count() // CELL + 1] @ axes, axis=0)
    return _ranked(_by_cells(vectors, k, centres, axes, reach), id_col, k, out_id)
