"""Daily change files: replay, history, delivery audits and the current roster.

Each row of ``roster_deltas`` is a player's whole new row, stamped with the
day of the file that delivered it (``delta_date``) and the time the source
changed the player (``updated_at``, UTC).  Files can repeat a row, deliver a
change late, or deliver an old change after a newer one; the newest change by
``updated_at`` always wins, whatever file it came in.

One player can carry a large share of all change rows.  The jobs therefore
reduce by (id, updated_at) or (id, delta_date) before any per-player window,
and pick a player's newest row with a partial aggregate rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadflow.functions.dates import utc_day
from squadflow.functions.football import DEFAULT_FORMATION
from squadflow.functions.money import exact_sum, money_thousands
from squadflow.operators.incremental import consecutive_pairs, numbered_versions, time_bucket, upsert_latest, version_history
from squadflow.operators.sketches import heavy_hitters
from squadflow.plans.lineups import strongest_formation
from squadflow.plans.questions import (
    cohort_leaders,
    goalkeeper_attributes,
    position_with_best_wage,
    striker_attributes,
    value_vs_wage,
)
from squadflow.plans.roster import curate, lineup_rules, one_per_player, with_club
from squadflow.sources import tables

# Columns kept in the version history besides the interval.
HISTORY_COLUMNS = ("club", "position", "overall", "value", "wage")

# Share of all change rows that makes a player "frequent", and the tolerance
# below it within which a player may or may not be reported.
FREQUENT_SUPPORT = 0.01
FREQUENT_SLACK = 0.001

# Changes of a player that are this far apart belong to different bursts.
BURST_GAP_SECONDS = 3600

# Relative standard error asked of the daily distinct-player sketch.
DAILY_PLAYERS_RSD = 0.01


def current_roster(raw: DataFrame, deltas: DataFrame) -> DataFrame:
    """The roster as it stands after all change files: one row per player.

    A player's newest change by ``updated_at`` replaces the base row; players
    first seen in a change file are added.  Columns: the raw file's columns
    in order, then ``updated_at`` and ``delta_date`` of the winning change
    (NULL for players never changed).  Selecting fewer columns afterwards
    prunes the scans of both tables.
    """
    base = one_per_player(raw)
    latest = upsert_latest(base, deltas, ["id"], "updated_at")
    return latest.select(*raw.columns, "updated_at", "delta_date")


def replay_all_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every change file to the base roster (type 1: newest change wins, no deletes)."""
    return current_roster(tables.roster_raw(spark, folder), tables.roster_deltas(spark, folder))


def history_of(raw: DataFrame, deltas: DataFrame) -> DataFrame:
    """Type-2 versions of every player (see ``roster_history_versions``)."""
    base = one_per_player(raw.select("id", *HISTORY_COLUMNS))
    changes = deltas.select("id", "updated_at", *HISTORY_COLUMNS)
    return version_history(base, changes, "id", "updated_at", HISTORY_COLUMNS)


def roster_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each player with the interval during which it was current.

    Version 0 is the base row (open start); changes follow in ``updated_at``
    order whatever file delivered them, repeats counted once.
    """
    return history_of(tables.roster_raw(spark, folder), tables.roster_deltas(spark, folder))


def club_moves(raw: DataFrame, deltas: DataFrame) -> DataFrame:
    """Club changes between consecutive versions of each player (NULL counts as a value).

    Versions are numbered once and paired with a single equi-join on
    (id, version_no).
    """
    base = one_per_player(raw.select("id", "club"))
    versions = numbered_versions(base, deltas.select("id", "updated_at", "club"), "id", "updated_at", ["club"])
    pairs = consecutive_pairs(versions, "id", "version_no", ["club"])
    moved = pairs.where(~F.col("prev_club").eqNullSafe(F.col("club")))
    return moved.select(
        "id", F.col("prev_club").alias("from_club"), F.col("club").alias("to_club"),
        F.col("valid_from").alias("moved_at"),
    )


def delta_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file day: rows, distinct changes, repeats, players, new players and late rows."""
    d = tables.roster_deltas(spark, folder).select("id", "delta_date", "updated_at")
    per_change = d.groupBy("delta_date", "id", "updated_at").agg(F.count(F.lit(1)).alias("_copies"))
    late = utc_day("updated_at") < F.col("delta_date")
    per_player = per_change.groupBy("delta_date", "id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_changes"),
        F.sum(F.when(late, F.col("_copies")).otherwise(0)).alias("_late"),
    )
    days = per_player.groupBy("delta_date").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_changes").alias("changes"),
        F.count(F.lit(1)).alias("players"),
        F.sum("_late").alias("late_rows"),
    )
    first_seen = d.groupBy("id").agg(F.min("delta_date").alias("delta_date"))
    base_ids = tables.roster_raw(spark, folder).select("id")
    new = first_seen.join(base_ids, "id", "left_anti").groupBy("delta_date").agg(
        F.count(F.lit(1)).alias("new_players")
    )
    out = days.join(new, "delta_date", "left")
    return out.select(
        "delta_date", "rows", "changes", (F.col("rows") - F.col("changes")).alias("repeats"),
        "players", F.coalesce("new_players", F.lit(0)).alias("new_players"), "late_rows",
    )


def _newest_by_file_day(changes: DataFrame, frame_end: int) -> DataFrame:
    """Per (id, delta_date): the greatest updated_at delivered in files up to that day.

    ``frame_end`` 0 includes the day itself, -1 only earlier days.  The window
    runs over one row per (player, file day).
    """
    per_day = changes.groupBy("id", "delta_date").agg(F.max("updated_at").alias("_day_max"))
    w = Window.partitionBy("id").orderBy("delta_date").rowsBetween(Window.unboundedPreceding, frame_end)
    return per_day.select("id", "delta_date", F.max("_day_max").over(w).alias("_newest"))


def _distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.roster_deltas(spark, folder).select("id", "updated_at", "delta_date").distinct()


def late_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered in a file dated after their change day, how late, and if superseded."""
    changes = _distinct_changes(spark, folder)
    day = utc_day("updated_at")
    late = changes.where(F.col("delta_date") > day).withColumn(
        "days_late", F.datediff(F.col("delta_date"), day)
    )
    newest = _newest_by_file_day(changes, 0)
    out = late.join(newest, ["id", "delta_date"])
    return out.select(
        "id", "updated_at", "delta_date", "days_late",
        (F.col("_newest") > F.col("updated_at")).alias("superseded"),
    )


def stale_change_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Changes older than a change of the same player delivered in an earlier file."""
    changes = _distinct_changes(spark, folder)
    before = _newest_by_file_day(changes, -1)
    out = changes.join(before, ["id", "delta_date"]).where(F.col("_newest") > F.col("updated_at"))
    return out.select("id", "updated_at", "delta_date", F.col("_newest").alias("newest_before"))


def duplicate_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Changes (id, updated_at) delivered more than once, with their number of copies."""
    d = tables.roster_deltas(spark, folder).select("id", "updated_at", "delta_date")
    groups = d.groupBy("id", "updated_at").agg(
        F.max("delta_date").alias("delta_date"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") > 1)


def player_change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more changes of a player, each less than an hour after the one before.

    Changes within one clock hour always belong together, so each player is
    reduced to one row per hour with changes.  Only those rows meet in a window.
    """
    changes = tables.roster_deltas(spark, folder).select("id", "updated_at").distinct()
    hours = changes.groupBy("id", time_bucket("updated_at", BURST_GAP_SECONDS).alias("_hour")).agg(
        F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last"), F.count(F.lit(1)).alias("_changes")
    )
    in_order = Window.partitionBy("id").orderBy("_hour")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = F.coalesce((pause >= BURST_GAP_SECONDS * 1_000_000).cast("int"), F.lit(0))
    bursts = hours.withColumn("_starts", starts).withColumn("_burst", F.sum("_starts").over(in_order))
    found = bursts.groupBy("id", "_burst").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_changes").alias("changes")
    )
    return found.where(F.col("changes") > 1).drop("_burst")


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct players per file day (HyperLogLog++)."""
    d = tables.roster_deltas(spark, folder).select("id", "delta_date")
    return d.groupBy("delta_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DAILY_PLAYERS_RSD).alias("players"),
    )


def frequent_delta_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players with at least 1% of all change rows, found in one bounded-memory pass."""
    d = tables.roster_deltas(spark, folder).select("id")
    return heavy_hitters(d, "id", FREQUENT_SUPPORT, FREQUENT_SLACK, "rows_estimate")


def current_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The current roster with value and wage in thousands."""
    return curate(replay_all_deltas(spark, folder))


def current_strongest_442_club(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest 4-4-2 club of the roster as it stands after all change files."""
    return strongest_formation(current_curated(spark, folder), lineup_rules(spark, folder, DEFAULT_FORMATION))


def current_value_wage_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Value and wage-bill leaders of the roster as it stands after all change files."""
    return value_vs_wage(current_curated(spark, folder))


def current_left_foot_midfield_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs tied for the most left-footed midfielders under 30 on the current roster."""
    return cohort_leaders(current_curated(spark, folder))


def current_best_paid_position(spark: SparkSession, folder: str) -> DataFrame:
    """The position with the highest mean wage on the current roster."""
    return position_with_best_wage(current_curated(spark, folder))


def current_goalkeeper_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The four skills with the highest mean among current goalkeepers rated 74 or more."""
    return goalkeeper_attributes(current_curated(spark, folder))


def current_striker_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The five skills with the highest mean among current strikers rated 74 or more."""
    return striker_attributes(current_curated(spark, folder))


def club_value_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each club's squad size and value in the base file against the roster after all change files.

    One row per player on each side (base lines are copies per id; the
    current roster has one row per id).  Clubs are exact texts, NULL and the
    placeholder left out; a club present on one side only has NULL on the
    other.  ``value_change`` treats a missing side's total as 0.
    """
    base = with_club(one_per_player(tables.roster_raw(spark, folder).select("id", "club", "value")))
    current = with_club(replay_all_deltas(spark, folder).select("id", "club", "value"))
    before = base.groupBy("club").agg(
        F.count(F.lit(1)).alias("base_players"), exact_sum(money_thousands("value")).alias("base_value_total")
    )
    after = current.groupBy("club").agg(
        F.count(F.lit(1)).alias("current_players"),
        exact_sum(money_thousands("value")).alias("current_value_total"),
    )
    both = before.join(after, "club", "full")
    change = F.coalesce("current_value_total", F.lit(0.0)) - F.coalesce("base_value_total", F.lit(0.0))
    return both.select(
        "club", "base_players", "current_players", "base_value_total", "current_value_total",
        change.alias("value_change"),
    )


def rating_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose overall differs between the base file and the current roster."""
    base = one_per_player(tables.roster_raw(spark, folder).select("id", "overall")).withColumnRenamed(
        "overall", "base_overall"
    )
    current = replay_all_deltas(spark, folder).select(
        "id", "name", F.col("overall").alias("current_overall")
    )
    both = base.join(current, "id").where(
        F.col("base_overall").isNotNull() & F.col("current_overall").isNotNull()
        & (F.col("base_overall") != F.col("current_overall"))
    )
    return both.select(
        "id", "name", "base_overall", "current_overall",
        (F.col("current_overall") - F.col("base_overall")).alias("change"),
    )
