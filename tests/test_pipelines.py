"""End-to-end runs: the stream, the daily run and the file-to-file ingest."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from squadflow import streaming
from squadflow.plans import  ingest
from squadflow.plans.roster import curated_roster
from squadflow.sources import tables
from squadflow.streaming.hourly_changes import stream_hourly_change_counts

from .compare import assert_same_rows, duckdb_rows
from .conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_hourly_counts_match_sql(spark, folder):
    path = data_folder(folder)
    expected = duckdb_rows(path, streaming.sql_statement("stream_hourly_change_counts"))
    assert_same_rows(stream_hourly_change_counts(spark, path), expected)
    # A second run resumes from the saved state and finds nothing new.
    assert_same_rows(stream_hourly_change_counts(spark, path), expected)


def test_csv_ingest_round_trip(spark):
    path = data_folder("sf0.001")
    raw = tables.roster_raw(spark, path)
    scratch = tempfile.mkdtemp(prefix="squadflow-ingest-")
    # A CSV export with spaced headers, as the feed delivers it.
    spaced = raw.toDF(*[c.replace("_", " ") if c in ("preferred_foot", "club_logo") else c for c in raw.columns])
    spaced.write.option("header", True).csv(f"{scratch}/csv")
    curated = ingest.ingest_players(spark, f"{scratch}/csv", f"{scratch}/curated", fmt="csv", schema=spaced.schema)
    assert curated.count() == raw.count()
    assert "preferred_foot" in curated.columns and "club_logo" in curated.columns
    expected = curated_roster(spark, path).select("id", "value", "wage")
    diff = curated.select("id", "value", "wage").exceptAll(expected)
    assert diff.count() == 0
    assert dict(curated.dtypes)["value"] == "double"
    assert curated.where(F.col("value").isNotNull()).count() > 0


def test_stream_resumes_with_state_after_a_restart(spark):
    from pyspark.sql import functions as F

    from squadflow.streaming.hourly_changes import run_hourly_counts

    path = data_folder("sf0.01")
    changes = tables.roster_deltas(spark, path)
    work = tempfile.mkdtemp(prefix="squadflow-stream-")
    source, state, result = f"{work}/incoming", f"{work}/state", f"{work}/result"
    # Two deliveries: the second holds later files, including rows that are late for the first's hours.
    changes.where(F.col("delta_date") <= "2024-08-15").write.parquet(source)
    first = run_hourly_counts(spark, source, changes.schema, state, result)
    assert first.count() > 0
    changes.where(F.col("delta_date") > "2024-08-15").write.mode("append").parquet(source)
    resumed = run_hourly_counts(spark, source, changes.schema, state, result)
    expected = duckdb_rows(path, streaming.sql_statement("stream_hourly_change_counts"))
    assert_same_rows(resumed, expected)
