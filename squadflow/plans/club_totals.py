"""Squad size, value and wage bill of every club, kept up to date by what changes.

A player's new row takes its amounts away from the old club and brings them to the new one.  Clubs are
therefore never summed again.  Their totals are the earlier ones plus the changes.  Work grows with the
change rows and with (club, day) pairs, not with players times days.

``apply_new_files`` keeps roster and totals in a folder between runs and reads only files it
has not applied.  ``club_value_timeline`` uses the same steps over all days at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadflow.functions.dates import utc_day
from squadflow.functions.football import club_present
from squadflow.functions.money import money_thousands
from squadflow.plans.roster import one_per_player
from squadflow.sources import tables

EXACT = "decimal(38,9)"


def _figures(amounts: Sequence[str]) -> Column:
    """A row's club and its amounts in thousands, added up later without rounding."""
    return F.struct("club", *[money_thousands(name).try_cast(EXACT).alias(name) for name in amounts])


def replacements(stored: DataFrame, changes: DataFrame, period: str, amounts: Sequence[str]) -> DataFrame:
    """(id, period, new, old): the rows that replace another one, or none, when changes are applied period by period.

    Of a period, each player's row with the greatest ``updated_at`` counts, if it is newer than
    all before it.  The window runs over one row per player and period.
    """
    newest = changes.groupBy("id", period).agg(
        F.max("updated_at").alias("_time"), F.max_by(_figures(amounts), "updated_at").alias("new")
    )
    before = stored.select("id", F.col("updated_at").alias("_base_time"), _figures(amounts).alias("_base"))
    in_order = Window.partitionBy("id").orderBy(period)
    earlier = F.max("_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    known = newest.join(before, "id", "left").withColumn("_known", F.greatest(earlier, "_base_time"))
    applied = known.where(F.col("_known").isNull() | (F.col("_time") > F.col("_known")))
    return applied.select("id", period, "new", F.coalesce(F.lag("new").over(in_order), "_base").alias("old"))


def club_changes(replaced: DataFrame, period: str, amounts: Sequence[str]) -> DataFrame:
    """Per period and club that a new or old row names: changes of players, sums and numbers of known amounts."""

    def side(row: str, sign: int) -> Column:
        known = [F.when(F.col(f"{row}.{a}").isNotNull(), sign).otherwise(0).alias(f"{a}_known") for a in amounts]
        sums = [(F.col(f"{row}.{a}") if sign > 0 else -F.col(f"{row}.{a}")).cast(EXACT).alias(a) for a in amounts]
        return F.struct(F.col(f"{row}.club").alias("club"), F.lit(sign).alias("players"), *sums, *known)

    moved = replaced.select(period, F.explode(F.array(side("new", 1), side("old", -1))).alias("m")).select(period, "m.*")
    return _summed(moved.where(club_present("club")), [period, "club"], amounts)


def _summed(rows: DataFrame, keys: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    counts = ["players", *[f"{a}_known" for a in amounts]]
    return rows.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts],
        *[F.coalesce(F.sum(a), F.lit(0)).cast(EXACT).alias(a) for a in amounts],
    )


def club_sums(players: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """The same figures for all players of every club."""
    rows = players.select(_figures(amounts).alias("f")).select("f.*").where(club_present("club"))
    known = {f"{a}_known": F.col(a).isNotNull().cast("int") for a in amounts}
    return _summed(rows.withColumns({"players": F.lit(1), **known}), ["club"], amounts)


def running_totals(start: DataFrame, changes: DataFrame, period: str, amounts: Sequence[str]) -> DataFrame:
    """Each club's figures after each period in which it changed; the window runs over a club's periods."""
    figures = ["players", *amounts, *[f"{a}_known" for a in amounts]]
    first = start.select("club", *[F.col(c).alias(f"_{c}") for c in figures])
    so_far = Window.partitionBy("club").orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    totals = [(F.sum(c).over(so_far) + F.coalesce(f"_{c}", F.lit(0))).cast(EXACT if c in amounts else "long").alias(c) for c in figures]
    return changes.join(first, "club", "left").select(period, "club", *totals)


def _total(amount: str) -> Column:
    return F.when(F.col(f"{amount}_known") > 0, F.col(amount).cast("double")).alias(f"{amount}_total")


def club_value_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Squad size and squad value (in thousands) of every club on each day that has a change file.

    A day shows each player's newest change before its end in UTC, whatever file delivered it, else the
    base row.  Clubs without players on a day have no row.
    """
    amounts = ["value"]
    deltas = tables.roster_deltas(spark, folder).select("id", "delta_date", "updated_at", "club", "value")
    base = one_per_player(tables.roster_raw(spark, folder).select("id", "club", "value"))
    # These tables have one row per calendar day.
    days = deltas.select(F.col("delta_date").alias("day")).distinct()
    days = days.withColumn("place", F.row_number().over(Window.orderBy("day")))
    changed = deltas.select(utc_day("updated_at").alias("day"), F.lit(None).cast("int").alias("place")).distinct()
    next_shown = F.first("place", ignorenulls=True).over(Window.orderBy("changed").rowsBetween(0, Window.unboundedFollowing))
    calendar = days.unionByName(changed).groupBy(F.col("day").alias("changed")).agg(F.max("place").alias("place"))
    shown = calendar.select("changed", next_shown.alias("place")).where("place IS NOT NULL")

    changes = deltas.withColumn("changed", utc_day("updated_at")).join(shown, "changed")
    stored = base.withColumn("updated_at", F.lit(None).cast("timestamp"))
    moves = club_changes(replacements(stored, changes, "place", amounts), "place", amounts)
    start = club_sums(base, amounts)
    # Every club starts on the first day, with no change if it has none.
    unchanged = start.select(F.lit(1).alias("place"), "club", *[(F.col(c) * 0).cast(t).alias(c) for c, t in moves.dtypes[2:]])
    moves = _summed(moves.unionByName(unchanged), ["place", "club"], amounts)
    totals = running_totals(start, moves, "place", amounts)
    following = F.lead("place").over(Window.partitionBy("club").orderBy("place"))
    last = days.select(F.max("place")).scalar()
    spans = totals.withColumn("_end", F.coalesce(following - 1, last)).where("players > 0 AND _end IS NOT NULL")
    shown_on = F.explode(F.sequence("place", "_end"))
    return spans.withColumn("place", shown_on).join(days, "place").select("day", "club", "players", _total("value"))


def _steps(spark: SparkSession, state: str) -> list:
    """The committed runs of a state folder, the latest last."""
    try:
        return spark.read.parquet(f"{state}/steps").orderBy("step").collect()
    except AnalysisException:  # nothing has been applied yet
        return []


def _kept(table: DataFrame, path: str) -> DataFrame:
    """``table`` as written to ``path``, so that several later steps don't compute it again."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def next_roster(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest row of each player, the stored one if a change is as old; whole rows are shuffled once."""
    rows = roster.withColumn("_stored", F.lit(True)).unionByName(
        changes.where("id IS NOT NULL").withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    kept = [c for c in rows.columns if c != "_stored"]
    newest = F.max_by(F.struct(*kept), F.struct("updated_at", "_stored")).alias("row")
    return rows.groupBy(F.col("id").alias("_id")).agg(newest).select("row.*")


def apply_new_files(base: DataFrame, changes: DataFrame, state: str) -> DataFrame:
    """Apply the change files that ``state`` has not seen, and return the totals of all clubs that files touched.

    ``changes`` should be partitioned by ``delta_date``, so that Spark opens only the files after the last applied
    day.  ``base`` is read in the first run only.  Each run writes a new roster and new club totals
    beside the old ones, and its last write records it.  A run that fails before that leaves nothing behind that counts.

    Returns (delta_date, club, players, value_total, wage_total), with amounts in thousands, for each file and club that a stored
    or replaced row of the file names.
    """
    spark, amounts = base.sparkSession, ["value", "wage"]
    steps = _steps(spark, state)
    new = changes
    if steps:
        new = changes.where(F.col("delta_date") > F.lit(steps[-1]["until"]))
        roster = spark.read.parquet(f"{steps[-1]['folder']}/roster")
    else:
        unseen = {"updated_at": F.lit(None).cast("timestamp"), "delta_date": F.lit(None).cast("date")}
        roster = one_per_player(base).withColumns(unseen)
    until = new.agg(F.max("delta_date")).first()[0]
    if until is not None:
        folder = f"{state}/{len(steps):06d}-{uuid.uuid4().hex[:12]}"
        if steps:
            totals = spark.read.parquet(f"{steps[-1]['folder']}/totals")
        else:
            totals = _kept(club_sums(roster, amounts), f"{folder}/start")
        moves = _kept(club_changes(replacements(roster, new, "delta_date", amounts), "delta_date", amounts), f"{folder}/moves")
        running_totals(totals, moves, "delta_date", amounts).write.parquet(f"{folder}/touched")
        _summed(totals.unionByName(moves.drop("delta_date")), ["club"], amounts).write.parquet(f"{folder}/totals")
        next_roster(roster if steps else base.withColumns(unseen), new).write.parquet(f"{folder}/roster")
        step = spark.createDataFrame([(len(steps), until, folder)], "step int, until date, folder string")
        step.coalesce(1).write.mode("append").parquet(f"{state}/steps")
        steps = _steps(spark, state)
    if not steps:
        empty = "delta_date date, club string, players long, value_total double, wage_total double"
        return spark.createDataFrame([], empty)
    touched = spark.read.parquet(*[f"{step['folder']}/touched" for step in steps])
    return touched.select("delta_date", "club", "players", _total("value"), _total("wage"))


def stored_roster(spark: SparkSession, state: str) -> DataFrame:
    """The roster as the last run of ``apply_new_files`` left it."""
    return spark.read.parquet(f"{_steps(spark, state)[-1]['folder']}/roster")
