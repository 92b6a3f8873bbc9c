"""Club totals that are kept up to date by changes. The players are made up for these tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from squadflow.plans import club_totals
from squadflow.plans.club_totals import apply_new_files, club_value_timeline, next_roster, stored_roster
from squadflow.plans.deltas import current_roster

RAW = "id long, club string, value string, wage string"
DELTAS = f"delta_date date, updated_at timestamp, {RAW}"


def day(n: int) -> date:
    return date(2024, 7, n)


@pytest.fixture(scope="module")
def base(spark):
    rows = [(1, "Reds", "€1M", "€10K"), (1, "Reds", "€1M", "€10K"), (2, "Reds", None, "€5K"), (3, "Null", "€2M", "€1K"), (4, "Blues", "€3M", None)]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture(scope="module")
def changes(spark):
    rows = [
        (day(1), datetime(2024, 7, 1, 9), 1, "Blues", "€1.5M", "€11K"),
        (day(1), datetime(2024, 7, 1, 8), 1, "Greens", "€9M", "€9K"),  # older than the row above
        (day(2), datetime(2024, 7, 1, 8, 30), 1, "Greens", "€9M", "€9K"),  # late, and older than what is stored
        (day(2), datetime(2024, 7, 2, 8), 5, "Reds", "€99999999999999999999999K", "€1K"),  # a new player
        (day(2), datetime(2024, 7, 2, 8), 5, "Reds", "€99999999999999999999999K", "€1K"),
        (day(4), datetime(2024, 7, 2, 9), 4, None, "€3M", None),  # late, but newer than what is stored
    ]
    return spark.createDataFrame(rows, DELTAS)


def test_totals_after_each_file(spark, base, changes, tmp_path):
    files, state = str(tmp_path / "files"), str(tmp_path / "state")
    arrive = lambda condition: changes.where(condition).write.mode("append").partitionBy("delta_date").parquet(files)
    apply = lambda: apply_new_files(base, spark.read.schema(changes.schema).parquet(files), state)

    arrive("delta_date = '2024-07-01'")
    first = {(r.delta_date, r.club): tuple(r)[2:] for r in apply().collect()}
    assert first == {(day(1), "Reds"): (1, None, 5.0), (day(1), "Blues"): (2, 4500.0, 11.0)}

    arrive("delta_date > '2024-07-01'")
    second = {(r.delta_date, r.club): tuple(r)[2:] for r in apply().collect()}
    assert second == first | {(day(2), "Reds"): (2, 99999999999999999999999.0, 6.0), (day(4), "Blues"): (1, 1500.0, 11.0)}
    runs = spark.read.parquet(f"{state}/steps").count()
    assert {(r.delta_date, r.club): tuple(r)[2:] for r in apply().collect()} == second
    assert spark.read.parquet(f"{state}/steps").count() == runs == 2

    rows = lambda df: sorted(df.select("id", "club", "value", "wage", "updated_at").collect(), key=repr)
    assert rows(stored_roster(spark, state)) == rows(current_roster(base, changes))


def test_whole_rows_are_shuffled_once(base, changes):
    unseen = base.withColumns({"updated_at": F.lit(None).cast("timestamp"), "delta_date": F.lit(None).cast("date")})
    found = next_roster(unseen, changes)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {r.id: r.club for r in found.collect()} == {1: "Blues", 2: "Reds", 3: "Null", 4: None, 5: "Reds"}


def test_changes_of_clubs_are_found_once(base, changes, tmp_path, monkeypatch):
    plans, totals = [], club_totals.running_totals

    def noted(*tables):
        plans.extend(t._jdf.queryExecution().executedPlan().toString() for t in tables[:2])
        return totals(*tables)

    monkeypatch.setattr(club_totals, "running_totals", noted)
    for until in (day(1), day(4)):
        apply_new_files(base, changes.where(F.col("delta_date") <= F.lit(until)), str(tmp_path / "state"))
    # Both later steps read what was stored, instead of shuffling the players again.
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)


def test_only_new_files_are_opened(spark, base, changes, tmp_path):
    changes.write.partitionBy("delta_date").parquet(str(tmp_path / "files"))
    files = spark.read.schema(changes.schema).parquet(str(tmp_path / "files"))
    new = files.where(F.col("delta_date") > F.lit(day(2)))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(delta_date" in plan and new.select(F.input_file_name()).distinct().count() == 1


def test_without_files_there_are_no_totals(spark, base, changes, tmp_path):
    assert apply_new_files(base, changes.limit(0), str(tmp_path / "state")).count() == 0


def test_timeline_shows_changes_on_the_day_they_were_made(spark, base, changes, tmp_path):
    base.write.parquet(str(tmp_path / "roster_raw.parquet"))
    changes.write.parquet(str(tmp_path / "roster_deltas.parquet"))
    found = {(r.day, r.club): (r.players, r.value_total) for r in club_value_timeline(spark, str(tmp_path)).collect()}
    reds = (2, 99999999999999999999999.0)
    assert found == {
        (day(1), "Reds"): (1, None), (day(1), "Blues"): (2, 4500.0), (day(2), "Reds"): reds, (day(2), "Blues"): (1, 1500.0),
        (day(4), "Reds"): reds, (day(4), "Blues"): (1, 1500.0),
    }
