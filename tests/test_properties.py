"""Property tests: random small rosters against brute-force answers.

The rosters are made up for the tests: a few clubs, positions, ratings with
ties and NULLs, and placeholder clubs.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from squadflow.operators import incremental
from squadflow.plans import questions

QUOTAS = {"GK": ("GK", 1), "CB": ("CB", 2), "RCB": ("CB", 2), "LCB": ("CB", 2), "ST": ("ST", 1),
          "CM": ("CM", 2), "LCM": ("CM", 2), "LM": ("LM", 1)}

player = st.tuples(
    st.sampled_from(["Alder", "Birch", "Cedar", "Null", None]),
    st.sampled_from(list(QUOTAS) + ["CAM", "RW", None]),
    st.sampled_from(["Left", "Right", None]),
    st.one_of(st.none(), st.integers(16, 40)),
    st.one_of(st.none(), st.integers(60, 66)),
)
rosters = st.lists(player, min_size=0, max_size=40)

SCHEMA = "id long, club string, position string, preferred_foot string, age int, overall int, " \
         "value double, wage double"
SETTINGS = settings(max_examples=15, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, partitions):
    data = [(i, c, p, f, a, o, 1.0, 1.0) for i, (c, p, f, a, o) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def _rules(spark):
    return spark.createDataFrame(
        [("4-4-2", p, s, q) for p, (s, q) in QUOTAS.items()], "formation string, position string, slot string, quota int"
    )


def _strongest_by_hand(rows):
    groups = defaultdict(list)
    for club, pos, _, _, overall in rows:
        if club is None or club == "Null" or pos not in QUOTAS:
            continue
        groups[(club, QUOTAS[pos][0])].append(overall)
    chosen = defaultdict(list)
    for (club, slot), ratings in groups.items():
        quota = next(q for s, q in QUOTAS.values() if s == slot)
        levels = sorted({r for r in ratings if r is not None}, reverse=True)
        if any(r is None for r in ratings):
            levels.append(None)
        keep = set(levels[:quota])
        chosen[club].extend(r for r in ratings if r in keep)
    best = None
    for club, picked in chosen.items():
        known = [r for r in picked if r is not None]
        if not known:
            continue
        mean = sum(known) / len(known)
        key = (-mean, club)
        if best is None or key < best[0]:
            best = (key, club, mean, len(picked))
    return [] if best is None else [(best[1], round(best[2], 9), best[3])]


@SETTINGS
@given(rows=rosters, partitions=st.integers(1, 4))
def test_cohort_leaders_match_brute_force(spark, rows, partitions):
    counts = defaultdict(int)
    for club, pos, foot, age, _ in rows:
        if (club not in (None, "Null") and pos in ("RWM", "RM", "RCM", "CM", "CAM", "CDM", "LCM", "LM", "LWM")
                and foot == "Left" and age is not None and age < 30):
            counts[club] += 1
    top = max(counts.values(), default=None)
    expected = sorted((c, n) for c, n in counts.items() if n == top)
    got = sorted((r.club, r.players) for r in questions.cohort_leaders(_frame(spark, rows, partitions)).collect())
    assert got == expected


changes = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 20), st.sampled_from(["a", "b", None])),
                   max_size=25)


@SETTINGS
@given(base=st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["x", "y"])), max_size=7, unique_by=lambda t: t[0]),
       delta=changes)
def test_upsert_matches_brute_force_and_is_idempotent(spark, base, delta):
    # Rows with the same (key, version) must be copies, as change feeds promise.
    seen = {}
    delta = [seen.setdefault((k, v), (k, v, c)) for k, v, c in delta]
    current = spark.createDataFrame([(k, c, -1) for k, c in base], "k int, c string, v int")
    d = spark.createDataFrame(delta, "k int, v int, c string") if delta else \
        spark.createDataFrame([], "k int, v int, c string")
    expected = {k: (c, -1) for k, c in base}
    for k, v, c in sorted(delta, key=lambda t: t[1]):
        expected[k] = (c, v)
    once = incremental.upsert_latest(current, d, ["k"], "v")
    got = {r.k: (r.c, r.v) for r in once.collect()}
    assert got == expected
    twice = incremental.upsert_latest(once, d, ["k"], "v")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
