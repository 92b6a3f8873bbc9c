"""Ingest and data quality of the raw player file.

``ingest_players`` turns a raw file (CSV or Parquet) into the curated Parquet
dataset: storage-safe names, money in thousands, every line kept.  The other
jobs explain what curation does to each player and report what cannot be
read: unparseable money and dates, column profiles, club spelling variants
and invalid position codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadflow.functions.dates import month_day_year
from squadflow.functions.football import POSITION_CODES
from squadflow.functions.money import money_thousands
from squadflow.operators.cleaning import curated_names
from squadflow.operators.text_types import column_types
from squadflow.plans.roster import curate, one_per_player
from squadflow.session import scratch_path
from squadflow.sources import tables
from squadflow.sources.files import scan_csv, scan_parquet, write_parquet


def ingest_players(
    spark: SparkSession, source: str, target: str, fmt: str = "csv", schema: T.StructType | None = None
) -> DataFrame:
    """Clean a raw player file into the curated Parquet dataset at ``target``.

    Replaces ``target`` and returns the curated table read back from it.  A
    CSV source is read with its header; pass ``schema`` to skip inference.
    """
    raw = scan_csv(spark, source, schema) if fmt == "csv" else scan_parquet(spark, source)
    write_parquet(curate(raw), target)
    return scan_parquet(spark, target)


def ingest_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The curated roster of a folder: every line, value and wage in thousands."""
    return curate(tables.roster_raw(spark, folder))


def parse_money_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Value, wage and release clause of each player as amounts in thousands."""
    raw = one_per_player(tables.roster_raw(spark, folder).select("id", "value", "wage", "release_clause"))
    return raw.select(
        "id",
        money_thousands("value").alias("value_k"),
        money_thousands("wage").alias("wage_k"),
        money_thousands("release_clause").alias("release_clause_k"),
    )


def parse_joined_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The joined text of each player and the date it denotes (NULL when unreadable)."""
    raw = one_per_player(tables.roster_raw(spark, folder).select("id", "joined"))
    return raw.select("id", F.col("joined").alias("joined_text"), month_day_year("joined").alias("joined"))


def normalize_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column name with its storage-safe name; fails on a collision.

    Works on the table's schema, which Spark reads from the Parquet footers.
    """
    names = tables.roster_raw(spark, folder).columns
    curated = curated_names(names)
    rows = [(i + 1, src, dst, src != dst) for i, (src, dst) in enumerate(zip(names, curated))]
    schema = "ordinal int, source_name string, curated_name string, changed boolean"
    return spark.createDataFrame(rows, schema)


def raw_problems(raw: DataFrame) -> DataFrame:
    """Lines whose money or date text cannot be read, one row per (line, reason).

    One pass over the lines: the three checks become an array that is
    exploded and filtered, instead of three scans joined by a union.
    """
    checks = [
        ("value", F.col("value"), money_thousands("value").isNull()),
        ("wage", F.col("wage"), money_thousands("wage").isNull()),
        ("joined", F.col("joined"), month_day_year("joined").isNull()),
    ]
    found = F.array(*[
        F.when(text.isNotNull() & bad, F.struct(F.lit(reason).alias("reason"), text.alias("raw_text")))
        for reason, text, bad in checks
    ])
    flagged = raw.withColumn("_problem", F.explode(F.filter(found, lambda p: p.isNotNull())))
    return flagged.select("*", "_problem.reason", "_problem.raw_text").drop("_problem")


def quarantine_raw_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set aside raw lines whose money or date text cannot be read, with the reason.

    The offending lines, whole, with ``reason`` and ``raw_text``, are written
    to a separate Parquet table (``target``, or a new folder below the
    session's checkpoint folder); the job returns (id, reason, raw_text) read
    back from that table.
    """
    lines = one_per_player(tables.roster_raw(spark, folder))
    path = target or scratch_path(spark, "quarantine")
    write_parquet(raw_problems(lines), path)
    return spark.read.parquet(path).select("id", "reason", "raw_text")


def roster_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the raw file: rows, NULLs, blank texts and distinct non-NULL values.

    The file is unpivoted to (column ordinal, value as text) and reduced to
    distinct values per column with a partial aggregate, so each column's
    cost is its number of distinct values; one final aggregate per column
    produces the profile.  Column names and text flags are attached from the
    schema afterwards, so shuffled rows carry only the ordinal and the value.
    An empty file has a row of zeros for each column.
    """
    raw = tables.roster_raw(spark, folder)
    names = [name for name, _ in raw.dtypes]
    text = [dtype == "string" for _, dtype in raw.dtypes]
    cells = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"`{name}`").cast("string").alias("v"))
        for i, name in enumerate(names)
    ])).alias("c")
    distinct = raw.select(cells).select("c.*").groupBy("ordinal", "v").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.element_at(F.array(*[F.lit(t) for t in text]), F.col("ordinal"))
    blank = is_text & F.col("v").rlike(r"^\s*$")
    profile = distinct.groupBy("ordinal").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("v").alias("distinct_values"),
    )
    column_name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("ordinal"))
    every = spark.range(1, len(names) + 1).select(F.col("id").cast("int").alias("ordinal"))
    return every.join(profile, "ordinal", "left").select(
        column_name.alias("column_name"),
        "ordinal",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
    )


def club_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Club names that differ only in letter case or surrounding spaces.

    One row per normalised name spelled more than one way, with the number of
    spellings, the lines over all of them and the most used spelling (ties to
    the smallest text).
    """
    clubs = tables.roster_raw(spark, folder).select("club").where(
        F.col("club").isNotNull() & (F.col("club") != "")
    )
    spelled = clubs.groupBy(F.lower(F.trim("club")).alias("normalized"), "club").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    grouped = spelled.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").alias("rows"),
        F.min_by("club", F.struct(-F.col("_rows"), F.col("club"))).alias("main_spelling"),
    )
    return grouped.where(F.col("spellings") > 1)


def position_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Position texts that are not valid codes (NULL included), with counts and fixability."""
    pos = F.col("position")
    valid = list(POSITION_CODES)
    bad = tables.roster_raw(spark, folder).select("position").where(pos.isNull() | ~pos.isin(valid))
    counted = bad.groupBy("position").agg(F.count(F.lit(1)).alias("rows"))
    fixable = F.coalesce(F.upper(F.trim(pos)).isin(valid), F.lit(False))
    return counted.select("position", "rows", fixable.alias("fixable"))


def file_type_drift(base: DataFrame, daily: DataFrame, file: str = "delta_date") -> DataFrame:
    """The type that each column of each daily file would be read as, and whether it differs from the base file's.

    Both tables hold the files' text (``scan_csv_text``); ``file`` tells the daily files apart, and
    only the base file's columns are reported.  A column without values has no type and doesn't differ.
    """
    found = column_types(daily.select(file, *[f"`{name}`" for name in base.columns]), [file])
    usual = column_types(base).withColumnRenamed("type", "base_type")
    return found.join(usual, "column_name").select(
        F.col(file).cast("date").alias(file), "column_name", F.col("type").alias("file_type"), "base_type",
        F.coalesce(F.col("type") != F.col("base_type"), F.lit(False)).alias("drifted"),
    )
