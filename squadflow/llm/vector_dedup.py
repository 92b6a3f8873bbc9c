"""Near-duplicate vectors by cosine similarity, found through one small-world graph per shard.

Every shard answers for every vector, so no link between shards is missed by the sharding.  A shard
tests its graph on its own vectors and widens the search until it finds nearly all links.  What a search finds is verified
exactly; where the angles to a node already prove a link, its vectors are only counted.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadflow.llm.small_world import build, search
from squadflow.operators.graph import connected_components
from squadflow.session import stored

SHARD = 16_384  # vectors in a graph
QUERIES = 65_536  # vectors that one task looks up in a graph
BEAM = 24  # nodes that a search keeps at first
AUDITED = 256  # vectors of a shard that test its graph
RECALL = 0.99  # share of their links that must be found
ROUNDING = 1e-6  # radians within which an angle proves nothing


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # lengths of very large and very small vectors stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Shard:
    """The vectors of one shard in the order of the nodes they hang on, and the graph over the nodes."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, threshold: float):
        self.threshold, self.beam = threshold, BEAM
        self.points = rows.astype(np.float32)
        self.layers = build(self.points, threshold)
        home = self.layers[-1].home
        angle = np.arccos(np.clip(np.einsum("ij,ij->i", rows, rows[home]), -1, 1))
        angle[home == np.arange(len(home))] = 0
        order = np.lexsort((angle, home))
        self.rows, self.ids, self.angle = rows[order], ids[order], angle[order]
        self.counted = np.concatenate(([0], np.cumsum(copies[order])))
        self.first = np.searchsorted(home[order], np.arange(len(home) + 1))
        self.home = dict(zip(ids.tolist(), home.tolist()))
        self.reach = np.zeros(len(home))  # the largest angle between a node and what hangs on it
        np.maximum.at(self.reach, home, angle)
        self._audit(rows)

    def _audit(self, rows: np.ndarray) -> None:
        some = np.unique(np.linspace(0, len(rows) - 1, AUDITED).astype(int))
        close = rows[some] @ rows.T >= self.threshold
        while self.beam < len(rows):
            found = self.nodes(rows[some])
            met = sum(np.isin(self.layers[-1].home[np.flatnonzero(near)], nodes).sum() for near, nodes in zip(close, found))
            if met >= RECALL * close.sum():
                break
            self.beam *= 2

    def nodes(self, queries: np.ndarray) -> list[np.ndarray]:
        """The nodes on which vectors similar to a query may hang, for each query.

        A search that ends with such nodes only may have missed some, and is repeated with a wider beam.
        """
        found: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(queries)
        left, beam, edge = np.arange(len(queries)), self.beam, np.arccos(self.threshold)
        while len(left):
            ids, sims = search(self.points, self.layers, queries[left].astype(np.float32), beam)
            far = edge + np.append(self.reach, 0)[ids] + 1e-3
            able = (sims > -np.inf) & (sims >= np.cos(np.minimum(far, np.pi)))
            for i, query in enumerate(left):
                found[query] = ids[i][able[i]]
            left, beam = left[able.all(axis=1)], beam * 2
        return found

    def links(self, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(id, n, ids) of each query with links: how many vectors it is linked with, itself included, and one id per node."""
        edge = np.arccos(self.threshold)
        for query_id, query, nodes in zip(ids.tolist(), queries, self.nodes(queries)):
            own = self.home.get(query_id)
            total, others = 0, []
            for node in {*nodes.tolist(), *([] if own is None else [own])}:
                first, end = self.first[node], self.first[node + 1]
                away = np.arccos(np.clip(self.rows[first] @ query, -1, 1))
                sure = first + np.searchsorted(self.angle[first:end], edge - away - ROUNDING)
                last = first + np.searchsorted(self.angle[first:end], edge + away + ROUNDING)
                near = sure + np.flatnonzero(self.rows[sure:last] @ query >= self.threshold)
                total += int(self.counted[sure] - self.counted[first] + (self.counted[near + 1] - self.counted[near]).sum())
                if sure > first or len(near):
                    others.append(int(self.ids[first if sure > first else near[0]]))
            if total:
                yield query_id, total, others


def near_vectors(vectors: DataFrame, threshold: float = 0.95, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """Each row of ``vectors`` with its near duplicates: (id, n_links, component_id, kept).

    ``n_links`` counts the other rows that were found with a cosine of at least ``threshold`` to
    it, ``component_id`` is the smallest id that links reach from it, and ``kept`` marks the row that has this id.
    Equal vectors are always found, others with a recall that each shard tests.  Vectors that are null,
    empty, zero or hold a null or non-finite component have no links, and only those of equal length are compared.
    Ids must be unique and not null.
    """
    values = F.col(vector)
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(sound, values).alias("vector"))
    equal = named.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    pool = stored(equal.withColumn("size", F.size("vector")), "vectors")
    count = pool.count()
    shards, blocks = -(-count // SHARD) or 1, -(-count // QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def index(rows: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(len(rows))
        ids, copies = (rows.column(name).to_numpy()[order] for name in ("id", "copies"))
        graph = pickle.dumps(Shard(ids, copies, _matrix(rows.column("vector"))[order], threshold))
        key = rows.select(["size", "shard"]).slice(0, 1)
        return key.append_column("graph", pa.array([graph], pa.binary()))

    def look_up(graphs: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(graphs) and len(rows):
            shard = pickle.loads(graphs.column("graph")[0].as_py())
            found = list(shard.links(rows.column("id").to_numpy(), _matrix(rows.column("vector"))))
        kinds = {"id": pa.int64(), "n": pa.int64(), "others": pa.list_(pa.int64())}
        return pa.table({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(kinds.items())})

    graphs = pool.withColumn("shard", part(shards)).groupBy("size", "shard").applyInArrow(index, "size int, shard int, graph binary")
    graphs = stored(graphs, "vector-graphs").withColumn("block", every(blocks))
    asked = pool.select("size", "id", "vector", every(shards).alias("shard"), part(blocks).alias("block"))
    keys = ["size", "shard", "block"]
    links = stored(
        graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(look_up, "id long, n long, others array<long>"), "vector-links"
    )
    totals = links.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    pairs = links.select("id", F.explode("others").alias("other")).where("id != other")
    parts = connected_components(pairs, "id", "other").select(F.col("node").alias("id"), "component")
    known = pool.select("vector", "id").join(totals, "id", "left").join(parts, "id", "left").select(
        "vector", "n_links", F.coalesce("component", "id").alias("component")
    )
    linked = named.join(known, "vector", "left")
    component = F.coalesce("component", "id")
    return linked.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
