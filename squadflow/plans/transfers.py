"""Player moves between clubs over the change period, and the club network they form.

A move is a club change between two consecutive versions of a player in the
type-2 history (base row, then distinct changes in ``updated_at`` order).
Clubs and moves form a graph: its connected components group clubs that
trade players, and PageRank scores clubs as destinations of moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.functions.football import club_present
from squadflow.operators.graph import connected_components, pagerank
from squadflow.plans.deltas import club_moves
from squadflow.sources import tables


def transfer_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every club change of a player from one version to the next (NULL counts as a value)."""
    return club_moves(tables.roster_raw(spark, folder), tables.roster_deltas(spark, folder))


def _real(col: str):
    return club_present(col) & (F.col(col) != "")


def club_links(spark: SparkSession, folder: str) -> DataFrame:
    """Moves whose both ends are real club names (not NULL, empty or the placeholder)."""
    return transfer_moves(spark, folder).where(_real("from_club") & _real("to_club"))


def club_net_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals, departures and net change per club over the change period."""
    moves = transfer_moves(spark, folder)
    ends = moves.select(
        F.explode(F.array(
            F.struct(F.col("to_club").alias("club"), F.lit(1).alias("arr"), F.lit(0).alias("dep")),
            F.struct(F.col("from_club").alias("club"), F.lit(0).alias("arr"), F.lit(1).alias("dep")),
        )).alias("e")
    ).select("e.*").where(_real("club"))
    per_club = ends.groupBy("club").agg(
        F.sum("arr").cast("long").alias("arrivals"), F.sum("dep").cast("long").alias("departures")
    )
    return per_club.withColumn("net", F.col("arrivals") - F.col("departures"))


def transfer_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs grouped into components connected by moves, labelled by their smallest name."""
    comps = connected_components(club_links(spark, folder), "from_club", "to_club")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("club"), "component", "size")


def transfer_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of clubs in the directed network of moves, weighted by move counts."""
    ranks = pagerank(club_links(spark, folder), "from_club", "to_club", tol=1e-9)
    return ranks.select(F.col("node").alias("club"), "score")
