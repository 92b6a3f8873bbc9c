"""Generic operators on small hand-made tables with known answers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from squadflow.functions.money import money_thousands
from squadflow.operators import cleaning, incremental, ranking
from squadflow.sources.files import scan_parquet, write_parquet

MONEY_CASES = [
    ("€12.5M", 12500.0), ("€12M", 12000.0), ("€16.1M", 16100.0), ("€750K", 750.0),
    ("€0", 0.0), ("0", 0.0), ("€500", 500.0), ("€2m", 2.0), ("-€3M", 3000.0),
    ("€1,200K", 1.0), ("n/a", None), ("", None), (None, None),
]


def test_money_shorthand(spark):
    df = spark.createDataFrame([(t,) for t, _ in MONEY_CASES], "t string")
    got = [r.k for r in df.select(money_thousands("t").alias("k")).collect()]
    assert got == [k for _, k in MONEY_CASES]


DATE_CASES = [
    ("Mar 04,2015", dt.date(2015, 3, 4)), ("Mar 4, 2015", dt.date(2015, 3, 4)),
    ("Feb 29, 2016", dt.date(2016, 2, 29)), ("Feb 30, 2015", None), ("2015-03-04", None),
    ("mar 4, 2015", None), ("Mar 4,  2015", None), ("", None), (None, None),
]


def test_header_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Weak Foot` int, `Club Logo` int")
    assert cleaning.normalize_names(df).columns == ["Weak_Foot", "Club_Logo"]
    clash = spark.createDataFrame([(1, 2)], "`Weak Foot` int, `Weak_Foot` int")
    with pytest.raises(ValueError):
        cleaning.normalize_names(clash)


def test_recode_and_filters(spark):
    df = spark.createDataFrame([("LCM",), ("GK",), (None,), ("Null",)], "p string")
    recoded = cleaning.recode(df, "p", {"LCM": "CM", "RCB": "CB"}, "slot").collect()
    assert [r.slot for r in recoded] == ["CM", "GK", None, "Null"]
    assert cleaning.drop_missing(df, "p").count() == 2
    assert cleaning.filter_cohort(df, members={"p": ["GK", "LCM"]}).count() == 2


def _players(spark):
    # Made-up curated players covering ties, NULL and placeholder clubs and NULL positions.
    rows = [
        (1, "Alder", "GK", "Right", 28, 80, 10000.0, 50.0),
        (2, "Alder", "GK", "Right", 31, 80, 8000.0, 40.0),
        (3, "Alder", "RCB", "Right", 25, 85, 30000.0, 90.0),
        (4, "Alder", "LCB", "Left", 26, 85, 28000.0, 80.0),
        (5, "Alder", "CB", "Right", 22, 70, 2000.0, 10.0),
        (6, "Alder", "CB", "Right", 20, 60, 500.0, 2.0),
        (7, "Alder", "LCM", "Left", 29, 74, 6000.0, 30.0),
        (8, "Birch", "ST", "Right", 24, 90, 60000.0, 300.0),
        (9, "Birch", "CAM", "Left", 23, 88, 20000.0, 100.0),
        (10, "Birch", "LM", "Left", 30, 78, 4000.0, 20.0),
        (11, "Cedar", "LDM", "Left", 21, 73, 3000.0, 8.0),
        (12, None, "CM", "Left", 22, 95, 0.0, 0.0),
        (13, "Null", "CM", "Left", 22, 96, 0.0, 0.0),
        (14, "Cedar", None, None, 19, 50, 100.0, 400.0),
    ]
    schema = ("id long, club string, position string, preferred_foot string, age int, overall int, "
              "value double, wage double")
    return spark.createDataFrame(rows, schema)


def _rules(spark):
    rows = [("4-4-2", p, s, q) for p, s, q in [
        ("GK", "GK", 1), ("RB", "RB", 1), ("LB", "LB", 1), ("CB", "CB", 2), ("RCB", "CB", 2), ("LCB", "CB", 2),
        ("RM", "RM", 1), ("RWM", "RM", 1), ("LM", "LM", 1), ("LWM", "LM", 1), ("CM", "CM", 2), ("RCM", "CM", 2),
        ("LCM", "CM", 2), ("CF", "CF", 1), ("RF", "CF", 1), ("LF", "CF", 1), ("ST", "ST", 1)]]
    return spark.createDataFrame(rows, "formation string, position string, slot string, quota int")


def test_rank_within_and_quota_selection(spark):
    df = spark.createDataFrame(
        [("A", "CB", 85, 2), ("A", "CB", 85, 2), ("A", "CB", 70, 2), ("A", "CB", 60, 2), ("A", "CB", None, 2)],
        "club string, slot string, overall int, quota int")
    ranked = sorted((r.overall if r.overall is not None else -1, r.rank)
                    for r in ranking.rank_within(df, ["club", "slot"], "overall").collect())
    assert ranked == [(-1, 4), (60, 3), (70, 2), (85, 1), (85, 1)]
    chosen = ranking.select_by_quota(df, ["club"], "slot", "overall", "quota")
    assert sorted(r.overall for r in chosen.collect()) == [70, 85, 85]


def test_global_ranks_and_leaders(spark):
    df = spark.createDataFrame([(c, v) for c, v in [("a", 5.0), ("b", 7.0), ("c", 7.0), ("d", None), ("e", 1.0)]],
                               "k string, v double")
    ranks = {r.k: r.rank for r in ranking.global_dense_rank(df, "v").collect()}
    assert ranks == {"b": 1, "c": 1, "a": 2, "e": 3, "d": 4}
    numbered = [r.k for r in ranking.global_row_number(df, [F.desc_nulls_last("v"), F.asc("k")], "n")
                .orderBy("n").collect()]
    assert numbered == ["b", "c", "a", "e", "d"]
    assert sorted(r.k for r in ranking.max_with_ties(df, "v").collect()) == ["b", "c"]
    lead = ranking.compare_leaders(df.withColumn("w", -F.col("v")), "k", "v", "w").first()
    assert (lead.v_leader, lead.w_leader, lead.same) == ("b", "e", False)
    best = ranking.top_per_group(df.withColumn("g", F.lit(1)), ["g"], [("v", True), ("k", False)], ["k", "v"])
    assert [(r.k, r.v) for r in best.collect()] == [("b", 7.0)]


def test_upsert_latest_is_type_one_and_idempotent(spark):
    current = spark.createDataFrame([(1, "Alder", 1), (2, "Birch", 1), (3, "Cedar", 1)], "id int, club string, v int")
    delta = spark.createDataFrame([(2, "Alder", 2), (2, "Cedar", 3), (3, None, 2), (4, "Birch", 2)],
                                  "id int, club string, v int")
    once = incremental.upsert_latest(current, delta, ["id"], "v")
    expected = [(1, "Alder", 1), (2, "Cedar", 3), (3, None, 2), (4, "Birch", 2)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    twice = incremental.upsert_latest(once, delta, ["id"], "v")
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_number_within_splits_a_hot_key(spark):
    # One key with many rows spread over buckets, and a small key.
    rows = [(1, i) for i in range(500)] + [(2, 7), (2, 3)]
    df = spark.createDataFrame(rows, "k int, t int")
    out = incremental.number_within(df, ["k"], "t", F.floor(F.col("t") / 37), "n")
    got = sorted((r.k, r.t, r.n) for r in out.collect())
    assert got == [(1, i, i + 1) for i in range(500)] + [(2, 3, 1), (2, 7, 2)]


def test_parquet_merge_and_overwrite(spark):
    base = tempfile.mkdtemp(prefix="squadflow-files-")
    write_parquet(spark.createDataFrame([(1,)], "a int"), f"{base}/p/part=1")
    write_parquet(spark.createDataFrame([(2, "x")], "a int, b string"), f"{base}/p/part=2")
    merged = scan_parquet(spark, f"{base}/p")
    assert sorted(merged.columns) == ["a", "b", "part"]
    assert sorted((r.a, r.b) for r in merged.collect()) == [(1, None), (2, "x")]
    write_parquet(spark.range(3), f"{base}/o")
    write_parquet(spark.range(2), f"{base}/o")
    assert scan_parquet(spark, f"{base}/o").count() == 2
