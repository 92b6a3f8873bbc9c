"""Learned models judged on held-out players and on their own invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadflow.plans import learning

from .conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_role_accuracy_on_held_out_players(spark, folder):
    out = learning.role_from_skills(spark, data_folder(folder)).toPandas()
    assert len(out) > 0
    assert (out.id % 5 == 0).all()
    assert set(out.predicted) <= {"GK", "DEF", "MID", "FWD"}
    assert (out.role == out.predicted).mean() >= 0.95


def test_value_model_beats_the_mean(spark):
    out = learning.value_from_ratings(spark, data_folder("sf0.01")).toPandas()
    assert (out.id % 5 == 0).all()
    actual, pred = np.log1p(out.value_k), np.log1p(out.predicted_value_k.clip(lower=0))
    r2 = 1 - ((actual - pred) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    assert r2 > 0.5, r2


def test_archetypes_cover_every_rated_player_once(spark):
    path = data_folder("sf0.01")
    out = learning.player_archetype_clusters(spark, path)
    assert out.select("id").distinct().count() == out.count()
    sizes = out.groupBy("archetype").count().collect()
    assert len(sizes) == learning.ARCHETYPES
    assert out.where(F.col("centre_distance") < 0).count() == 0
