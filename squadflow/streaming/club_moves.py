"""Club moves, announced from the change files as they arrive, each once.

The stream keeps two things per player: the known club and the time of the newest change.  Each micro-batch writes those that
it changed, and its moves, to folders named by its number.  A batch that is repeated after a failure replaces what it wrote
before, so a restarted query neither repeats nor misses a move.  Changes that are older than one already seen never revise an
announced move.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadflow.functions.football import club_present
from squadflow.plans.roster import one_per_player

MOVES = "id long, name string, from_club string, to_club string, moved_at timestamp, announced_on date"
STATE = "id long, club string, newest timestamp"


def _named(club: str) -> Column:
    """The club as written, NULL if it is missing."""
    return F.when(club_present(club) & (F.col(club) != ""), F.col(club))


def applied_changes(changes: DataFrame, state: DataFrame, base: DataFrame) -> DataFrame:
    """The changes newer than all before them: (id, name, from_club, to_club, moved_at, announced_on, is_last).

    ``from_club`` is the club known before the change and ``to_club`` the one known after it.  ``state`` has the club and newest
    change of each player seen earlier, and ``base`` (id, base_club) the clubs of the others.
    """
    seen = state.select(F.col("id").alias("_id"), F.struct("club", "newest").alias("_seen"))
    rows = changes.join(base, "id", "left").join(seen, F.col("id").eqNullSafe(F.col("_id")), "left")
    in_order = Window.partitionBy("id").orderBy("delta_date", "updated_at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_newest", F.greatest("_seen.newest", F.max("updated_at").over(before)))
    applied = rows.where("_newest IS NULL OR updated_at > _newest").withColumn("_named", _named("club"))
    start = F.when(F.col("_seen").isNull(), _named("base_club")).otherwise(F.col("_seen.club"))
    from_club = F.coalesce(F.last("_named", ignorenulls=True).over(before), start)
    return applied.select(
        "id", "name", from_club.alias("from_club"), F.coalesce("_named", from_club).alias("to_club"),
        F.col("updated_at").alias("moved_at"), F.col("delta_date").alias("announced_on"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("is_last"),
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches have written to ``path`` so far, with the number of each row's batch."""
    try:
        return spark.read.schema(f"{schema}, batch long").option("basePath", path).parquet(path)
    except AnalysisException:  # no batch has written anything yet
        return spark.createDataFrame([], f"{schema}, batch long")


def announce_club_moves(base: DataFrame, changes: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Process the change files that have arrived since the last run and return all moves announced so far.

    ``changes`` is a stream of (id, name, club, updated_at, delta_date); ``base`` gives the clubs known before it.  Clubs that
    differ only in letter case or surrounding spaces are the same, and a missing one changes nothing.  Files
    must arrive in the order of their dates.  ``checkpoint`` keeps the stream's position and the state of the players.
    """
    spark, players = changes.sparkSession, f"{checkpoint}/players"
    known = one_per_player(base.select("id", F.col("club").alias("base_club")))
    plain = lambda club: F.lower(F.trim(club))

    def announce(batch: DataFrame, number: int) -> None:
        earlier = _read(batch.sparkSession, players, STATE).where(F.col("batch") < number)
        state = earlier.groupBy("id").agg(F.max_by("club", "newest").alias("club"), F.max("newest").alias("newest"))
        applied = applied_changes(batch, state, known).persist()
        moved = applied.where(plain("from_club") != plain("to_club")).drop("is_last")
        moved.write.mode("overwrite").parquet(f"{output}/batch={number}")
        last = applied.where("is_last").select("id", F.col("to_club").alias("club"), F.col("moved_at").alias("newest"))
        last.write.mode("overwrite").parquet(f"{players}/batch={number}")
        applied.unpersist()

    query = (
        changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(announce).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _read(spark, output, MOVES).drop("batch")
