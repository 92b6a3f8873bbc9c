"""The six analysis questions on the curated roster, and their fuller tables.

Each question has a DataFrame function (players in, answer out) and a job
``name(spark, folder)`` that reads the folder's tables.  The questions:

* which clubs have the most left-footed midfielders under 30 (all tied clubs);
* which club's best 4-4-2 line-up is strongest (see ``lineups``);
* which club has the highest squad value, the highest wage bill, and whether
  they are the same club;
* which position earns the highest mean wage;
* which skills stand out among good goalkeepers (four) and strikers (five).

Clubs are compared as exact text; NULL and the placeholder ``Null`` mean "no
club" and are left out of club questions but not of position questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.functions.football import GOOD_OVERALL, MIDFIELD_CODES, SKILLS, club_present
from squadflow.functions.money import exact_sum
from squadflow.operators.aggregates import means_and_counts, ordered_list
from squadflow.operators.cleaning import filter_cohort
from squadflow.operators.ranking import (
    compare_leaders,
    global_dense_rank,
    global_row_number,
    max_with_ties,
    rank_rows_in_small_groups,
    top_rows,
)
from squadflow.plans.roster import curated_roster, with_club

# ---------------------------------------------------------------- cohort


def midfield_cohort_counts(players: DataFrame) -> DataFrame:
    """Left-footed midfielders under 30 per club: (club, players)."""
    cohort = filter_cohort(
        players,
        members={"position": MIDFIELD_CODES, "preferred_foot": ["Left"]},
        where=(F.col("age") < 30) & club_present("club"),
    )
    return cohort.groupBy("club").agg(F.count(F.lit(1)).alias("players"))


def cohort_leaders(players: DataFrame) -> DataFrame:
    """Every club tied for the largest cohort count: (club, players)."""
    return max_with_ties(midfield_cohort_counts(players), "players")


def left_foot_midfield_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs tied for the most left-footed midfielders under 30."""
    return cohort_leaders(curated_roster(spark, folder))


def cohort_counts_all_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Every club's cohort count with its dense rank (1 = the leaders)."""
    counts = midfield_cohort_counts(curated_roster(spark, folder))
    return global_dense_rank(counts, "players", "cohort_rank").select("club", "players", "cohort_rank")


def leader_club_list(spark: SparkSession, folder: str) -> DataFrame:
    """The leading clubs as one text sorted by code point, with their shared count."""
    leaders = cohort_leaders(curated_roster(spark, folder))
    listed = leaders.agg(
        F.expr("listagg(club, ', ') WITHIN GROUP (ORDER BY club)").alias("clubs"),
        F.max("players").alias("players"),
        F.count(F.lit(1)).alias("_n"),
    )
    return listed.where(F.col("_n") > 0).drop("_n")


def leader_text(leaders: DataFrame) -> DataFrame:
    """Club names of a leaders table joined with ', ' in code-point order."""
    return ordered_list(leaders, "club", sep=", ", out="clubs")


# ---------------------------------------------------------- money leaders


def club_money(players: DataFrame) -> DataFrame:
    """Per club with a real name: players, value_total and wage_total (thousands)."""
    return with_club(players).groupBy("club").agg(
        F.count(F.lit(1)).alias("players"),
        exact_sum("value").alias("value_total"),
        exact_sum("wage").alias("wage_total"),
    )


def value_vs_wage(players: DataFrame) -> DataFrame:
    """Value leader, wage leader (each ties to the smallest name) and whether they match."""
    cmp = compare_leaders(club_money(players), "club", "value_total", "wage_total")
    return cmp.select(
        F.col("value_total_leader").alias("value_club"),
        "value_total",
        F.col("wage_total_leader").alias("wage_club"),
        "wage_total",
        F.col("same").alias("same_club"),
    )


def value_wage_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The club with the highest squad value, the one with the highest wage bill, and if they match."""
    return value_vs_wage(curated_roster(spark, folder))


def club_money_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every club's value and wage totals with dense ranks (NULL totals last)."""
    money = club_money(curated_roster(spark, folder))
    ranked = global_dense_rank(money, "value_total", "value_rank")
    ranked = global_dense_rank(ranked, "wage_total", "wage_rank")
    return ranked.select("club", "players", "value_total", "wage_total", "value_rank", "wage_rank")


# ---------------------------------------------------------- position wages


def position_wages(players: DataFrame) -> DataFrame:
    """Per exact position text (NULL left out): players and mean wage."""
    return (
        players.where(F.col("position").isNotNull())
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("players"), F.try_divide(exact_sum("wage"), F.count("wage")).alias("mean_wage"))
        .where(F.col("mean_wage").isNotNull())
    )


def position_with_best_wage(players: DataFrame) -> DataFrame:
    """The position with the highest mean wage, ties to the smallest text."""
    return top_rows(position_wages(players), "mean_wage", ["position"], k=1).select(
        "position", "mean_wage"
    )


# The DataFrame form of the question; the job below reads it from a folder.
best_paid_position_of = position_with_best_wage


def best_paid_position(spark: SparkSession, folder: str) -> DataFrame:
    """The playing position with the highest mean wage."""
    return position_with_best_wage(curated_roster(spark, folder))


def position_wage_table(spark: SparkSession, folder: str) -> DataFrame:
    """All positions by mean wage, highest first, numbered by ``place``."""
    wages = position_wages(curated_roster(spark, folder))
    placed = global_row_number(wages, [F.desc("mean_wage"), F.asc("position")], "place")
    return placed.select("place", "position", "players", "mean_wage")


# ------------------------------------------------------------- skill means


def skill_ranking(cohort: DataFrame, k: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """The k skills with the highest mean over a cohort, per group when keyed.

    Means over non-NULL values; skills with no value are dropped; ties go to
    the smaller skill name; ranks are 1..k without gaps.  The 34 means come
    from one wide aggregate, so each row is read once.
    """
    means = means_and_counts(cohort, list(keys), SKILLS).where(F.col("mean").isNotNull())
    ranked = rank_rows_in_small_groups(means, list(keys), [F.desc("mean"), F.asc("attribute")])
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "attribute", "mean")


def role_attributes(players: DataFrame, position: str, k: int) -> DataFrame:
    """Top-k skills among players of one exact position rated at least 74."""
    cohort = players.where((F.col("position") == position) & (F.col("overall") >= GOOD_OVERALL))
    return skill_ranking(cohort, k)


def goalkeeper_attributes(players: DataFrame, k: int = 4) -> DataFrame:
    return role_attributes(players, "GK", k)


def striker_attributes(players: DataFrame, k: int = 5) -> DataFrame:
    return role_attributes(players, "ST", k)


def goalkeeper_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The four skills with the highest mean among goalkeepers rated 74 or more."""
    return goalkeeper_attributes(curated_roster(spark, folder))


def striker_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The five skills with the highest mean among strikers rated 74 or more."""
    return striker_attributes(curated_roster(spark, folder))


def top_skills_every_position(spark: SparkSession, folder: str) -> DataFrame:
    """For every position, the five skills with the highest mean among players rated 74+."""
    players = curated_roster(spark, folder)
    cohort = players.where(F.col("position").isNotNull() & (F.col("overall") >= GOOD_OVERALL))
    return skill_ranking(cohort, 5, ("position",))


def skill_means_all_players(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of every skill rating over all lines, as a long table."""
    return means_and_counts(curated_roster(spark, folder), [], SKILLS)


def skill_profile_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of each skill for every exact position text."""
    players = curated_roster(spark, folder).where(F.col("position").isNotNull())
    return means_and_counts(players, ["position"], SKILLS)
