"""Club moves announced from a stream of made-up change files, over a restart."""

from __future__ import annotations

from datetime import date, datetime

from squadflow.streaming import club_moves
from squadflow.streaming.club_moves import announce_club_moves


def test_moves_are_announced_once_over_a_restart(spark, tmp_path):
    base = spark.createDataFrame([(1, "Reds"), (1, "Reds"), (2, None), (3, "Null"), (4, "Blues")], "id long, club string")
    schema = "id long, name string, club string, updated_at timestamp, delta_date date"
    at = lambda day, hour: datetime(2024, 7, day, hour)
    folder = str(tmp_path / "files")

    def run(*rows: tuple) -> list[tuple]:
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        found = announce_club_moves(base, stream, str(tmp_path / "checkpoint"), str(tmp_path / "moves"))
        return sorted((r.id, r.name, r.from_club, r.to_club, r.moved_at, r.announced_on) for r in found.collect())

    first = run(
        (1, "Ann", " REDS ", at(1, 8), date(2024, 7, 1)), (1, "Ann", "Blues", at(1, 10), date(2024, 7, 1)),
        (1, "Ann", "Blues", at(1, 10), date(2024, 7, 1)), (1, "Ann", None, at(1, 12), date(2024, 7, 1)),
        (2, "Bo", "Reds", at(1, 9), date(2024, 7, 1)), (3, "Cy", "", at(1, 9), date(2024, 7, 1)),
    )
    assert first == [(1, "Ann", " REDS ", "Blues", at(1, 10), date(2024, 7, 1))]
    second = run(
        (1, "Ann", "Greens", at(1, 11), date(2024, 7, 2)),  # late: older than the newest change seen
        (2, "Bo", "Greens", at(2, 9), date(2024, 7, 2)), (3, "Cy", "Blues", at(2, 9), date(2024, 7, 2)),
    )
    assert second == [*first, (2, "Bo", "Reds", "Greens", at(2, 9), date(2024, 7, 2))]
    assert run() == second


def test_players_are_not_handled_one_by_one(spark):
    changes = spark.createDataFrame([], "id long, name string, club string, updated_at timestamp, delta_date date")
    state = spark.createDataFrame([], club_moves.STATE)
    plan = club_moves.applied_changes(changes, state, spark.createDataFrame([], "id long, base_club string"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_a_repeated_batch_replaces_its_moves(spark, tmp_path):
    schema = "id long, name string, club string, updated_at timestamp, delta_date date"
    base = spark.createDataFrame([(1, "Reds")], "id long, club string")
    folder, checkpoint = str(tmp_path / "files"), tmp_path / "checkpoint"
    for day, club in ((1, "Blues"), (2, "Greens")):
        row = (1, "Ann", club, datetime(2024, 7, day, 8), date(2024, 7, day))
        spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
        run = lambda: announce_club_moves(base, spark.readStream.schema(schema).parquet(folder), str(checkpoint), str(tmp_path / "moves"))
        found = run()
    expected = [("Reds", "Blues"), ("Blues", "Greens")]
    assert sorted((r.moved_at, r.from_club, r.to_club) for r in found.collect()) == [
        (datetime(2024, 7, d + 1, 8), *clubs) for d, clubs in enumerate(expected)
    ]
    # The query died before it could note that the last batch was done.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert sorted((r.from_club, r.to_club) for r in run().collect()) == sorted(expected)
