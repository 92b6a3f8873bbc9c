"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy for many queries at once.

Vectors that reach a given similarity to a node hang on that node instead of becoming
one.  Thousands of copies thus fill no neighbour lists, and one found node leads to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 16  # neighbours of a node
CANDIDATES = 32  # vectors among which a node's neighbours are chosen
LAYER_RATIO = 16  # each layer has this many times the vectors of the one above
SCANNED = 256  # vectors at the top, which are compared one by one
BATCH = 512  # vectors that are added, or queries that walk, together
OPENED = 2  # nodes that a query opens at a time


@dataclass
class Layer:
    """The graph over the first vectors: each node's neighbours, and the node that each vector hangs on or is.

    Lists are padded with the number of vectors.
    """

    links: np.ndarray
    home: np.ndarray


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
    """From its start node, each query opens the neighbours of the best nodes it met until none of its ``beam`` best is unopened."""
    none, rows = len(links) - 1, np.arange(len(queries))
    ids = np.full((len(queries), beam), none)
    sims = np.full(ids.shape, -np.inf, dtype=vectors.dtype)
    ids[:, 0], sims[:, 0] = start, np.einsum("ij,ij->i", vectors[start], queries)
    unopened = ids < none
    seen = np.zeros((len(queries), none + 1), dtype=bool)
    seen[:, none] = seen[rows, start] = True
    while len(rows):
        order = np.where(unopened[rows], sims[rows], -np.inf)
        pick = np.argpartition(-order, OPENED - 1, axis=1)[:, :OPENED]
        opened = np.where(np.take_along_axis(order, pick, 1) > -np.inf, np.take_along_axis(ids[rows], pick, 1), none)
        unopened[rows[:, None], pick] = False
        near = links[opened].reshape(len(rows), -1)
        row, column = np.nonzero(~seen[rows[:, None], near])
        # Most neighbours were met before, so only few are left to sort; two opened nodes may share some.
        fresh = np.sort(row * (none + 1) + near[row, column])
        row, found = np.divmod(fresh[np.diff(fresh, prepend=-1) > 0], none + 1)
        seen[rows[row], found] = True
        counts = np.bincount(row, minlength=len(rows))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        met = np.full((len(rows), counts.max(initial=0)), none)
        met_sims = np.full(met.shape, -np.inf, dtype=sims.dtype)
        met[row, place] = found
        met_sims[row, place] = np.einsum("ij,ij->i", vectors[found], queries[rows[row]])
        every = np.concatenate((sims[rows], met_sims), axis=1)
        best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        keep = lambda old, new: np.take_along_axis(np.concatenate((old[rows], new), axis=1), best, 1)
        ids[rows], unopened[rows], sims[rows] = keep(ids, met), keep(unopened, met < none), np.take_along_axis(every, best, 1)
        rows = rows[unopened[rows].any(axis=1)]
    return ids, sims


def search(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each query finds in the last layer, and their similarities; free places hold the number of vectors."""
    ids, sims = [], []
    for at in range(0, len(queries), BATCH):
        some = queries[at : at + BATCH]
        start = (some @ vectors[:SCANNED].T).argmax(axis=1)
        for layer in layers:
            last = layer is layers[-1]
            found, close = _walk(vectors, layer.links, some, layer.home[start], beam if last else OPENED * 4)
            start = found[np.arange(len(some)), close.argmax(axis=1)]
        ids.append(found)
        sims.append(close)
    return np.concatenate(ids), np.concatenate(sims)


def _choose(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, none: int) -> np.ndarray:
    """Up to WIDTH neighbours per row: the nearest first, those nearer to a chosen one than to the row's node last."""
    order = np.argsort(-sims, axis=1, kind="stable")[:, :CANDIDATES]
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    real = sims > -np.inf
    rows = vectors[np.where(real, ids, 0)]
    between = np.matmul(rows, rows.transpose(0, 2, 1))
    apart = np.zeros(ids.shape, dtype=bool)
    for i in range(ids.shape[1]):
        apart[:, i] = real[:, i] & ~(apart[:, :i] & (between[:, i, :i] > sims[:, i : i + 1])).any(axis=1)
    first = np.argsort(np.where(apart, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :WIDTH]
    chosen = np.where(np.take_along_axis(real, first, 1), np.take_along_axis(ids, first, 1), none)
    return np.pad(chosen, ((0, 0), (0, WIDTH - chosen.shape[1])), constant_values=none)


def _settle(close: np.ndarray) -> np.ndarray:
    """For each vector of a batch, the earlier one that it hangs on, or itself; ``close`` says which pairs are similar."""
    home = np.arange(len(close))
    for i in np.flatnonzero(np.tril(close, -1).any(axis=1)):
        nodes = np.flatnonzero(close[i, :i] & (home[:i] == np.arange(i)))
        home[i] = nodes[0] if len(nodes) else i
    return home


def _layer(vectors: np.ndarray, above: list[Layer], size: int, threshold: float) -> Layer:
    """The graph over the first ``size`` vectors, which are added batch by batch."""
    layer = Layer(np.full((size + 1, WIDTH), size), np.arange(size))
    done = 0
    while done < size:
        new = np.arange(done, min(size, max(2 * done, SCANNED), done + BATCH))
        batch = vectors[new]
        among = batch @ batch.T
        if done:
            ids, sims = search(vectors, [*above, layer], batch, CANDIDATES)
            nearest = sims.argmax(axis=1)
            near, found = sims[np.arange(len(new)), nearest], ids[np.arange(len(new)), nearest]
        else:
            ids, sims = np.full((len(new), 0), size), np.zeros((len(new), 0), dtype=vectors.dtype)
            near, found = np.full(len(new), -np.inf), new
        hung = near >= threshold
        close = among >= threshold
        close[:, hung] = close[hung] = False
        layer.home[new] = np.where(hung, found, new[_settle(close)])
        nodes = np.flatnonzero(layer.home[new] == new)
        among = among[np.ix_(nodes, nodes)]
        np.fill_diagonal(among, -np.inf)
        beside = np.argsort(-among, axis=1)[:, :CANDIDATES]
        ids = np.concatenate((ids[nodes], new[nodes][beside]), axis=1)
        sims = np.concatenate((sims[nodes], np.take_along_axis(among, beside, 1)), axis=1)
        layer.links[new[nodes]] = _choose(vectors, ids, sims, size)
        _link_back(vectors, layer.links, new[nodes])
        done = new[-1] + 1
    return layer


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer the new nodes to the neighbours they chose, which keep the best of old and new."""
    none = len(links) - 1
    target, source = links[new].ravel(), np.repeat(new, WIDTH)
    source, target = source[target < none], target[target < none]
    sims = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-sims, target))
    source, target = source[order], target[order]
    changed, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    offered = np.full((len(changed), min(counts.max(initial=0), CANDIDATES)), none)
    fits = place < offered.shape[1]
    offered[np.repeat(np.arange(len(changed)), counts)[fits], place[fits]] = source[fits]
    offered[(offered[:, :, None] == links[changed][:, None, :]).any(axis=2)] = none  # chosen from both sides
    ids = np.concatenate((links[changed], offered), axis=1)
    sims = np.einsum("ijk,ik->ij", vectors[np.minimum(ids, none - 1)], vectors[changed])
    links[changed] = _choose(vectors, ids, np.where(ids < none, sims, -np.inf), none)


def build(vectors: np.ndarray, threshold: float) -> list[Layer]:
    """The layers from the smallest to the one of all vectors; those at least ``threshold`` similar to a node hang on it."""
    sizes = [len(vectors)]
    while sizes[-1] > SCANNED * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[Layer] = []
    for size in reversed(sizes):
        layers.append(_layer(vectors, layers, size, threshold))
    return layers
