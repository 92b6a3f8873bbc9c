"""Models learned from the player file: style archetypes, roles and market value.

Training and scoring run on Spark's ML library over distinct players.  The
held-out players of the role and value models are those whose id is a
multiple of five; the others train the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.functions.football import SKILLS, role_of
from squadflow.functions.money import money_thousands
from squadflow.operators.learning import classify, cluster, regress
from squadflow.plans.roster import one_per_player
from squadflow.sources import tables

ARCHETYPES = 6
HOLD_OUT_EVERY = 5
VALUE_FEATURES = ("age", "overall", "potential", *SKILLS)


def _all_known(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _held_out() -> F.Column:
    return F.col("id") % HOLD_OUT_EVERY == 0


def player_archetype_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Playing-style archetypes: k-means over the standardised 34 skills of each player."""
    raw = tables.roster_raw(spark, folder).select("id", "name", "position", *SKILLS)
    rated = one_per_player(raw.where(_all_known(SKILLS)))
    clustered = cluster(rated, SKILLS, ARCHETYPES, out="archetype")
    return clustered.select("id", "name", "position", "archetype", "centre_distance")


def role_from_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Predict GK/DEF/MID/FWD from the 34 skills for held-out players."""
    raw = tables.roster_raw(spark, folder).select("id", "position", *SKILLS)
    labelled = one_per_player(raw).withColumn("role", role_of("position"))
    labelled = labelled.where(F.col("role").isNotNull() & _all_known(SKILLS))
    scored = classify(labelled.where(~_held_out()), labelled.where(_held_out()), SKILLS, "role")
    return scored.select("id", "role", "predicted")


def value_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict market value (thousands) from age, ratings and skills for held-out players."""
    raw = tables.roster_raw(spark, folder).select("id", "value", *VALUE_FEATURES)
    valued = one_per_player(raw).withColumn("value_k", money_thousands("value"))
    valued = valued.where(F.col("value_k").isNotNull() & _all_known(VALUE_FEATURES))
    scored = regress(valued.where(~_held_out()), valued.where(_held_out()), VALUE_FEATURES, "value_k",
                     out="predicted_value_k")
    return scored.select("id", "value_k", "predicted_value_k")
