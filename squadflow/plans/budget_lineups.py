"""The strongest complete line-up that each club can field on half its wage bill.

A line-up takes a fixed number of players for every slot of a formation.  For each slot,
a knapsack finds the lowest wages at which its players reach every possible sum of ratings, and the slots'
answers are added up.  Spark first reduces each slot to the cheapest players of each rating, as many as the slot
takes, so a club of any size gives a small problem.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadflow.functions.money import WELL_WRITTEN, money_thousands
from squadflow.plans.lineups import RULES_BROADCAST_ROWS
from squadflow.operators.joins import broadcast_if_small
from squadflow.plans.roster import lineup_rules, one_per_player, with_club
from squadflow.sources import tables

UNIT = 1_000_000  # wages are added as whole millionths of a thousand
NEVER = np.iinfo(np.int64).max // 4  # the wages of a sum that can't be reached


def cheapest_choices(ratings: np.ndarray, wages: np.ndarray, quota: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest wages at which ``quota`` players reach each sum of ratings, and which players are taken on the way."""
    top = int(np.sort(ratings)[-quota:].sum())
    cost = np.full((quota + 1, top + 1), NEVER)
    cost[0, 0] = 0
    taken = np.zeros((len(ratings), quota + 1, top + 1), dtype=bool)
    for i, (rating, wage) in enumerate(zip(ratings.tolist(), wages.tolist())):
        if rating > top:
            continue
        with_player = cost[:-1, : top + 1 - rating] + wage
        better = with_player < cost[1:, rating:]
        taken[i, 1:, rating:] = better
        cost[1:, rating:] = np.where(better, with_player, cost[1:, rating:])
    return cost[quota], taken


def worth_taking(ratings: np.ndarray, wages: np.ndarray, quota: int) -> np.ndarray:
    """The players of a slot without those whom ``quota`` others match or beat in both rating and wage.

    A line-up with such a player leaves out one of the others, who can take the place at no loss.
    """
    kept, lowest = [], []  # the lowest wages so far, negative, as a heap
    for i in np.lexsort((wages, -ratings)).tolist():
        if len(lowest) < quota:
            heapq.heappush(lowest, -wages[i])
        elif wages[i] < -lowest[0]:
            heapq.heapreplace(lowest, -wages[i])
        else:
            continue
        kept.append(i)
    return np.sort(kept)


def best_lineup(players: pd.DataFrame, budget: float) -> tuple[int, int, list[int]] | None:
    """(sum of ratings, wages, ids) of the strongest affordable line-up, the cheapest of equals; None if there is none.

    ``players`` has the columns id, slot, quota, overall and wage, and enough players for every slot.  Ratings must not be negative.
    """
    cost, steps = np.zeros(1, dtype=np.int64), []
    slots, names = pd.factorize(players["slot"], sort=True)
    quotas, every_id, every_rating, every_wage = (players[c].to_numpy() for c in ("quota", "id", "overall", "wage"))
    for slot in range(len(names)):
        at = np.flatnonzero(slots == slot)
        at = at[np.lexsort((every_id[at], every_wage[at], every_rating[at]))]
        quota = int(quotas[at[0]])
        at = at[worth_taking(every_rating[at], every_wage[at], quota)]
        ids, ratings, wages = every_id[at], every_rating[at], every_wage[at]
        own, taken = cheapest_choices(ratings, wages, quota)
        total = np.full(len(cost) + len(own) - 1, NEVER)
        share = np.zeros(len(total), dtype=np.int64)
        # A sum counts only if no higher one costs as little.
        above = np.append(np.minimum.accumulate(own[::-1])[::-1][1:], NEVER)
        for rating in np.flatnonzero(own < above).tolist():
            part = total[rating : rating + len(cost)]
            better = cost + own[rating] < part
            part[better] = (cost + own[rating])[better]
            share[rating : rating + len(cost)][better] = rating
        steps.append((ids, ratings, quota, taken, share))
        cost = np.minimum(total, NEVER)
    able = np.flatnonzero(cost <= min(budget, NEVER - 1))
    if not len(able):
        return None
    at, chosen = int(able[-1]), []
    best = at, int(cost[at])
    for ids, ratings, quota, taken, share in reversed(steps):
        rest, left = int(share[at]), quota
        at -= rest
        for i in reversed(range(len(ids))):
            if left and taken[i, left, rest]:
                chosen.append(int(ids[i]))
                rest, left = rest - int(ratings[i]), left - 1
    return *best, chosen


def lineups_within_budget(players: DataFrame, rules: DataFrame) -> DataFrame:
    """Each club's best affordable line-up of any formation; clubs without one have no row.

    ``players`` has one row per player: id, club, position, overall and wage in thousands, none of them
    NULL.  The budget is half the sum of a club's wages, which are in thousands.
    """
    players = players.withColumn("wage", F.round(F.col("wage") * UNIT).cast("long"))
    bills = players.groupBy("club").agg(F.sum("wage").alias("bill"))
    slots = rules.groupBy("formation").agg(F.count_distinct("slot").alias("slots"))
    fitting = players.join(broadcast_if_small(rules, RULES_BROADCAST_ROWS), "position")
    place = F.row_number().over(Window.partitionBy("club", "formation", "slot", "overall").orderBy("wage", "id"))
    cheapest = fitting.withColumn("_place", place).where(F.col("_place") <= F.col("quota"))
    # Only clubs that can fill every slot of a formation go on to the knapsack.
    filled = cheapest.groupBy("club", "formation", "slot").agg(F.count("*").alias("able"), F.max("quota").alias("quota")).where("able >= quota")
    complete = filled.groupBy("club", "formation").agg(F.count("*").alias("slots")).join(slots, ["formation", "slots"]).drop("slots")
    ready = cheapest.join(complete, ["club", "formation"]).join(bills, "club").select(
        "club", "formation", "bill", "slot", "quota", "id", "overall", "wage"
    )

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        found = best_lineup(rows, first["bill"] // 2)
        kept = [(first["club"], int(first["bill"]), first["formation"], *found)] if found else []
        return pd.DataFrame(kept, columns=["club", "bill", "formation", "total_overall", "cost", "player_ids"])

    schema = "club string, bill long, formation string, total_overall long, cost long, player_ids array<long>"
    options = ready.groupBy("club", "formation").applyInPandas(choose, schema)
    order = F.struct(-F.col("total_overall"), F.col("cost"), F.col("formation"))
    best = options.groupBy("club").agg(F.min_by(F.struct("bill", "total_overall", "cost", "formation", "player_ids"), order).alias("b"))
    return best.select("club", "b.*").select(
        "club", (F.col("bill") / (2 * UNIT)).alias("budget"), "total_overall", (F.col("cost") / UNIT).alias("total_wage"),
        "formation", "player_ids",
    )


def best_eleven_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """For every club, the strongest complete line-up whose wages are at most half of the club's.

    Only players with a rating and a well-written wage (or ``€0``) count, since a misread wage would look cheap.
    """
    raw = tables.roster_raw(spark, folder).select("id", "club", "position", "overall", "wage")
    sound = F.col("overall").isNotNull() & (F.col("club") != "") & (F.col("wage").rlike(WELL_WRITTEN) | (F.col("wage") == "€0"))
    players = one_per_player(with_club(raw).where(sound)).withColumn("wage", money_thousands("wage"))
    return lineups_within_budget(players, lineup_rules(spark, folder))
