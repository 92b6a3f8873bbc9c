"""File readers, the column profile and load checks on small made-up inputs."""

from __future__ import annotations

from squadflow.operators.ranking import sort_rows
from squadflow.plans import ingest
from squadflow.sources import tables
from squadflow.sources.files import scan_csv


def test_csv_types_are_inferred(spark, tmp_path):
    # Made-up players.
    (tmp_path / "players.csv").write_text("ID,Name,Score,Club Name\n1,Ana,7.5,Rovers\n2,Bo,,\n", encoding="utf-8")
    players = scan_csv(spark, str(tmp_path / "players.csv"))
    assert players.dtypes == [("ID", "int"), ("Name", "string"), ("Score", "double"), ("Club Name", "string")]
    assert [tuple(r) for r in players.orderBy("ID").collect()] == [(1, "Ana", 7.5, "Rovers"), (2, "Bo", None, None)]


def test_a_column_that_only_a_later_file_has_is_read(spark, tmp_path):
    path = tables.table_path(str(tmp_path), tables.ROSTER_DELTAS)
    spark.createDataFrame([(1, "Ana")], "id long, name string").write.parquet(path)
    spark.createDataFrame([(2, "Bo", "x")], "id long, name string, agent string").write.mode("append").parquet(path)
    changes = tables.roster_deltas(spark, str(tmp_path)).select("id", "name", "agent")
    assert sorted(map(tuple, changes.collect())) == [(1, "Ana", None), (2, "Bo", "x")]


def test_profile_of_an_empty_file_has_every_column(spark, tmp_path):
    path = tables.table_path(str(tmp_path), tables.ROSTER_RAW)
    spark.createDataFrame([], "id long, name string").write.parquet(path)
    profile = ingest.roster_column_profile(spark, str(tmp_path)).orderBy("ordinal").collect()
    assert [tuple(r) for r in profile] == [("id", 1, 0, 0, 0, 0), ("name", 2, 0, 0, 0, 0)]


def test_sorted_rows_with_nulls_and_ties(spark):
    rows = spark.createDataFrame([(2, "b"), (1, "z"), (None, "a"), (2, "a")], "n int, t string").repartition(3)
    assert [tuple(r) for r in sort_rows(rows, ["n", "t"]).collect()] == [(None, "a"), (1, "z"), (2, "a"), (2, "b")]
