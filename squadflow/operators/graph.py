"""Graph algorithms on edge tables, as iterated DataFrame joins and aggregates.

Graphs are DataFrames of edges; every round is a join and an aggregate
distributed over the executors, and lineage is cut with reliable
tables written to the session's checkpoint folder, so long iterations
neither grow their plans nor lose work when an executor is lost.

* ``connected_components`` -- alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
  Each node ends up linked to the smallest node of its component.
* ``pagerank`` -- power iteration with teleport and the mass of dangling
  nodes spread evenly, until the L1 change of a round is below a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from squadflow.session import discard, stored, stored_at

ROUNDS_PER_TABLE = 10


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Link every neighbour larger than u to the smallest node of u's closed neighbourhood.
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    big = e.where(F.col("v") > F.col("u")).join(m, "u")
    return big.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        big.select(F.col("m").alias("u"), F.col("v").alias("v"))
    ).where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Link u and its smaller neighbours to the smallest of them.
    small = e.where(F.col("v") <= F.col("u"))
    m = small.groupBy("u").agg(F.min("v").alias("m"))
    linked = small.join(m, "u")
    pairs = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    ).where(F.col("a") != F.col("b"))
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    ).distinct()


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 100) -> DataFrame:
    """Each node with the smallest node of its connected component (direction ignored).

    Returns (node, component).  Nodes are compared in their column's
    natural order (code-point order for strings).
    """
    spark = edges.sparkSession
    links = stored(edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")), "components")
    e, before, path = _undirected(links, "_src", "_dst"), None, None
    for _ in range(max_rounds):
        # A fixed point is reached when a round leaves the number and the hashes of the edges as they are.
        seen = Observation()
        star, at = stored_at(_small_star(_large_star(e)).observe(
            seen, F.count("*").alias("edges"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hashes")
        ), "components")
        if path:
            discard(spark, path)
        e, path, now = star, at, seen.get
        if now == before or not now["edges"]:
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nodes = links.select(F.col("_src").alias("node")).union(links.select(F.col("_dst").alias("node"))).distinct()
    # After convergence every non-root node has exactly one link: to its root.
    roots = e.groupBy("u").agg(F.min("v").alias("v"))
    labelled = nodes.join(roots, nodes["node"] == roots["u"], "left")
    return labelled.select("node", F.least(F.coalesce("v", "node"), F.col("node")).alias("component"))


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str | None = None,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank of the nodes of a weighted directed graph.

    score(B) = (1 - d) / N + d * (sum over A of score(A) * w(A, B) / out(A)
    + sum over nodes A without out-edges of score(A) / N), scores summing to
    1.  What nodes without out-edges spread evenly only scales all scores, so rounds
    leave it out and the result is scaled to 1.  ``ROUNDS_PER_TABLE`` rounds
    run between two stored tables, until the L1 change of a round is below
    ``tol``; without convergence in ``max_rounds`` it raises.  Returns (node, score).
    """
    spark = edges.sparkSession
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), w.alias("w")).groupBy("a", "b").agg(F.sum("w").alias("w"))
    trans = stored(e.join(e.groupBy("a").agg(F.sum("w").alias("out")), "a").select(
        "a", "b", (F.lit(damping) * F.col("w") / F.col("out")).alias("p")
    ), "pagerank")
    nodes = stored(trans.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "pagerank")
    n = nodes.count()

    def one_round(ranks: DataFrame) -> DataFrame:
        # A broadcast would send all scores through the driver in every round.
        flow = trans.join(ranks.hint("shuffle_hash"), trans["a"] == ranks["node"]).select(
            F.col("b").alias("node"), (F.col("score") * F.col("p")).alias("score")
        )
        return start.unionByName(flow).groupBy("node").agg(F.sum("score").alias("score"))

    start = nodes.select("node", F.lit((1.0 - damping) / max(n, 1)).alias("score"))
    ranks, path = start, None
    for _ in range(-(-max_rounds // ROUNDS_PER_TABLE) if n else 0):
        for _ in range(ROUNDS_PER_TABLE):
            before, ranks = ranks, one_round(ranks)
        # Scores only grow towards the solution, so the change is a difference of sums.
        seen, earlier = Observation(), Observation()
        ranks = one_round(before.observe(earlier, F.sum("score").alias("total")))
        ranks, at = stored_at(ranks.observe(seen, F.sum("score").alias("total")), "pagerank")
        if path:
            discard(spark, path)
        path, total = at, seen.get["total"]
        if (total - earlier.get["total"]) / total < tol:
            return ranks.select("node", (F.col("score") / total).alias("score"))
    if n:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    return start
