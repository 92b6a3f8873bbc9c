"""Shared inputs of the roster jobs: the curated roster and per-player views.

The *curated roster* is the raw player file with storage-safe column names
and ``value`` and ``wage`` parsed into doubles in thousands.  Every line of
the file stays, repeated lines included; curation is a narrow projection, so
the analysis jobs run straight off the raw Parquet with column pruning and
filter pushdown instead of reading a materialised copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.functions.football import club_present
from squadflow.operators.cleaning import normalize_money, normalize_names
from squadflow.sources import tables

MONEY_COLUMNS = ("value", "wage")


def curate(raw: DataFrame) -> DataFrame:
    """Storage-safe names, and value and wage in thousands; all lines kept."""
    return normalize_money(normalize_names(raw), MONEY_COLUMNS)


def curated_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The curated roster of a folder's ``roster_raw`` table."""
    return curate(tables.roster_raw(spark, folder))


def one_per_player(df: DataFrame) -> DataFrame:
    """One row per player id (lines with equal id are copies of one another).

    Deduplicating on the id alone, rather than on whole rows, lets Catalyst
    drop every column a later step does not use, down to the Parquet scan.
    """
    return df.dropDuplicates(["id"])


def with_club(df: DataFrame) -> DataFrame:
    """Rows whose club is a real value (neither NULL nor the placeholder text)."""
    return df.where(club_present("club"))


def lineup_rules(spark: SparkSession, folder: str, formation: str | None = None) -> DataFrame:
    """Formation rules (formation, position, slot, quota), optionally for one formation."""
    rules = tables.formations(spark, folder).select("formation", "position", "slot", "quota")
    if formation is not None:
        rules = rules.where(F.col("formation") == formation)
    return rules
