"""Similar players: the nearest good players by their 34 skill ratings.

Good players are distinct players rated 74 or more with all 34 skills known.
Distance is Euclidean over the skills.  ``similar_players_exact`` returns the
exact five nearest other good players (ties to the smaller id);
``similar_players_approx`` trades a few missed neighbours for a cheaper
search.  Both compute distances in blocks and skip groups of players that are too
far away (see ``operators.neighbors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.functions.football import GOOD_OVERALL, SKILLS
from squadflow.operators.neighbors import knn_approx, knn_exact
from squadflow.plans.roster import one_per_player
from squadflow.sources import tables

NEIGHBOURS = 5


def good_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players rated 74 or more with every skill known: (id, 34 skills)."""
    raw = tables.roster_raw(spark, folder).select("id", "overall", *SKILLS)
    known = F.lit(True)
    for s in SKILLS:
        known = known & F.col(s).isNotNull()
    good = raw.where((F.col("overall") >= GOOD_OVERALL) & known)
    return one_per_player(good).select("id", *SKILLS)


def similar_players_exact(spark: SparkSession, folder: str) -> DataFrame:
    """For every good player, the five nearest other good players by skill ratings."""
    return knn_exact(good_players(spark, folder), "id", SKILLS, NEIGHBOURS)


def similar_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximately the five nearest other good players, at lower cost."""
    return knn_approx(good_players(spark, folder), "id", SKILLS, NEIGHBOURS)
