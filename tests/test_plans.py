"""Plan shape: filters and column pruning reach the scan, no Python in the question plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from squadflow.plans import deltas, questions

from .conftest import data_folder


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(plan: str) -> list[list[str]]:
    return [re.findall(r"(\w+):", m) for m in re.findall(r"ReadSchema: struct<(.*)>", plan)]


def test_cohort_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(questions.left_foot_midfield_leaders(spark, data_folder("sf0.001")))
    assert "In(position, [CAM,CDM,CM,LCM,LM,LWM,RCM,RM,RWM])" in plan
    assert "EqualTo(preferred_foot,Left)" in plan and "LessThan(age,30)" in plan
    for schema in read_schemas(plan):
        assert sorted(schema) == ["age", "club", "position", "preferred_foot"]


def test_goalkeeper_question_reads_only_what_it_needs(spark):
    plan = plan_text(questions.goalkeeper_top_skills(spark, data_folder("sf0.001")))
    assert "EqualTo(position,GK)" in plan and "GreaterThanOrEqual(overall,74)" in plan
    for schema in read_schemas(plan):
        assert "value" not in schema and "name" not in schema and len(schema) == 36


def test_top_one_is_a_top_k_not_a_sort(spark):
    plan = plan_text(questions.best_paid_position(spark, data_folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_current_roster_prunes_both_tables(spark):
    plan = plan_text(deltas.current_strongest_442_club(spark, data_folder("sf0.001")))
    for schema in read_schemas(plan):
        assert len(schema) <= 5, schema
