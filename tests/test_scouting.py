"""Bargains, the world ranking, skill relevance, bursts and column types with hand-worked answers on made-up players."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from squadflow.functions.football import SKILLS
from squadflow.operators.text_types import column_types
from squadflow.plans.deltas import player_change_bursts
from squadflow.plans.ingest import file_type_drift
from squadflow.sources.files import scan_csv_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("players"))
    rows = [  # id, position, overall, value, crossing, finishing
        (1, "ST", 80, "€2M", 50, 10), (1, "ST", 80, "€2M", 50, 10), (2, "ST", 80, "€2000K", 60, 10), (3, "ST", 80, "€3M", 70, 10),
        (4, "ST", 70, "€2M", 40, None), (5, "ST", 70, "€1.5M", None, 10), (6, "ST", 90, "€900M", 90, 10), (7, "ST", None, "€1K", 1, 1),
        (8, "GK", 50, "€1K", 5, 5), (9, "GK", 60, "€0", 5, 5), (10, None, 99, "€1K", 5, 5), (11, "ST", 71, "€2.1m", 5, 10),
    ]
    kinds = "id long, position string, overall int, value string, crossing int, finishing int, name string, club string"
    others = ", ".join(f"{skill} int" for skill in SKILLS[2:])
    table = [(*row, f"Player {row[0]}", None, *[None] * (len(SKILLS) - 2)) for row in rows]
    spark.createDataFrame(table, f"{kinds}, {others}").write.parquet(f"{path}/roster_raw.parquet")
    return path


def test_bursts(spark, tmp_path):
    start = datetime(2024, 7, 1, 23, 10)
    minutes = {1: [0, 59, 118, 178, 200], 2: [0, 60, 120], 3: [5], 4: [0, 0, 0]}
    rows = [(player, start + timedelta(minutes=m)) for player, times in minutes.items() for m in times]
    spark.createDataFrame(rows, "id long, updated_at timestamp").write.parquet(str(tmp_path / "roster_deltas.parquet"))
    found = {(r.id, r.started_at): (r.ended_at, r.changes) for r in player_change_bursts(spark, str(tmp_path)).collect()}
    at = lambda m: start + timedelta(minutes=m)
    assert found == {(1, at(0)): (at(118), 3), (1, at(178)): (at(200), 2)}


def test_types_follow_every_value(spark, tmp_path):
    base = ["a,b,c,d,e", "1,2147483648,1.5,-0,", "-007,1,2,x,"]
    daily = ["a,b,c,d,e", "1,99999999999999999999,1.,3, 1", '2,,"line\nbreak",4,']
    folder = tmp_path / "daily" / "day=2024-07-01"
    folder.mkdir(parents=True)
    (tmp_path / "base.csv").write_text("\n".join(base))
    (folder / "part.csv").write_text("\n".join(daily))
    usual = scan_csv_text(spark, str(tmp_path / "base.csv"))
    assert {r.column_name: r.type for r in column_types(usual).collect()} == {
        "a": "int", "b": "bigint", "c": "double", "d": "string", "e": None
    }
    drift = file_type_drift(usual, scan_csv_text(spark, str(tmp_path / "daily")), "day").collect()
    assert {r.column_name: (r.file_type, r.drifted) for r in drift} == {
        "a": ("int", False), "b": ("double", True), "c": ("string", True), "d": ("int", True), "e": ("string", False)
    }
