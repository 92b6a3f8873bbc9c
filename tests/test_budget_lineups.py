"""Line-ups within a budget against all possible line-ups of small made-up clubs."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np

from squadflow.plans.budget_lineups import lineups_within_budget, worth_taking

RULES = [("2-1", "A", "left", 2), ("2-1", "B", "left", 2), ("2-1", "C", "right", 1), ("1-1", "A", "one", 1), ("1-1", "C", "two", 1)]


def best(players: list[tuple]) -> tuple | None:
    budget, found = sum(p[4] for p in players) / 2, []
    for formation in ("2-1", "1-1"):
        slots = {slot: quota for f, _, slot, quota in RULES if f == formation}
        choices = [
            combinations([p for p in players if (formation, p[2], slot, quota) in RULES], quota) for slot, quota in slots.items()
        ]
        for chosen in product(*choices):
            eleven = [p for part in chosen for p in part]
            if sum(p[4] for p in eleven) <= budget:
                found.append((-sum(p[3] for p in eleven), sum(p[4] for p in eleven)))
    return min(found, default=None)


def test_lineups_match_all_combinations(spark):
    pick = random.Random(6)
    players = [
        (i, f"Club {pick.randint(1, 40)}", pick.choice("ABCD"), pick.randint(1, 9), pick.choice([0.0, 0.5, 1.0, 1.25, 2.0, 30.0]))
        for i in range(350)
    ]
    players += [(1000 + i, "Large", pick.choice("ABC"), pick.randint(50, 52), 1.0 + i % 3) for i in range(60)]
    table = spark.createDataFrame(players, "id long, club string, position string, overall int, wage double")
    rules = spark.createDataFrame(RULES, "formation string, position string, slot string, quota int")
    rows = {r.club: r for r in lineups_within_budget(table, rules).collect()}
    by_id = {p[0]: p for p in players}
    for club in {p[1] for p in players}:
        members = [p for p in players if p[1] == club]
        want = best(members)
        assert (club in rows) == (want is not None)
        if want:
            r = rows[club]
            eleven = [by_id[i] for i in r.player_ids]
            assert (-r.total_overall, r.total_wage) == want and r.budget == sum(p[4] for p in members) / 2
            assert len(set(r.player_ids)) == len(eleven) == int(r.formation[0]) + 1
            assert all(p[1] == club for p in eleven)
            assert (sum(p[3] for p in eleven), sum(p[4] for p in eleven)) == (r.total_overall, r.total_wage)
            slots = sorted(slot for p in eleven for f, position, slot, _ in RULES if (f, position) == (r.formation, p[2]))
            assert slots == sorted(s for s, q in {(s, q) for f, _, s, q in RULES if f == r.formation} for _ in range(q))


def test_players_whom_enough_others_beat_are_left_out():
    ratings, wages = np.array([80, 70, 75, 60, 80, 90]), np.array([5, 5, 9, 1, 5, 9])
    assert sorted(worth_taking(ratings, wages, 1)) == [0, 3, 5]
    assert sorted(worth_taking(ratings, wages, 2)) == [0, 3, 4, 5]
