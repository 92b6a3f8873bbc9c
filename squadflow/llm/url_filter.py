"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hex digits of a digest that the join compares first


def url_host(url: Column) -> Column:
    """The text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The text from the host's end up to ``?``, ``#`` or the URL's end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(F.length(host).cast("string"), F.lit(":"), host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has (host, path, verdict).  A rule fits its host and every
    subdomain when the URL's path starts with the rule's path; the longest
    fitting rule wins, and ``block`` wins between equal rules.  URLs no rule
    fits get a null rule and the ``default`` verdict, as do null URLs and texts
    without ``://``, whose host and path are empty.  Columns of ``pages`` that
    have the names of the added ones are replaced.

    Each distinct (host, path) is expanded into host suffixes and path prefixes.  Only
    shapes that occur among the rules are built: a suffix for each number of
    labels, a prefix for each number of closing slashes, and one for each length of a
    rule path that doesn't end in a slash.  The expressions meet the rules on a
    short hash prefix and are confirmed by the whole digest.
    """
    rules = rules.select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("_rule_host"),
        F.coalesce("path", F.lit("")).alias("_rule_path"),
        F.col("verdict").alias("_rule_verdict"),
    ).where("_rule_host IS NOT NULL")
    slashes = F.length("_rule_path") - F.length(F.replace("_rule_path", F.lit("/")))
    closed = F.col("_rule_path").endswith("/")
    shapes = rules.select(
        (F.size(F.split("_rule_host", r"\.", -1))).alias("labels"),
        F.when(closed, slashes).alias("slashes"),
        F.when(~closed, F.length("_rule_path")).alias("chars"),
    ).distinct().collect()

    added = ("host", "path", "rule", "verdict")
    judged = pages.select(
        *[c for c in pages.columns if c not in added],
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    def expression(shape) -> Column:
        host = F.substring_index("host", ".", -shape["labels"])
        if shape["slashes"] is not None:
            path = F.concat(F.substring_index("path", "/", shape["slashes"]), F.lit("/"))
        else:
            path = F.substring("path", 1, shape["chars"])
        return F.when(F.startswith("path", path), _digest(host, path))

    found = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_distinct(F.array(*map(expression, shapes)))).alias("_digest"))
        .where("_digest IS NOT NULL")
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
    )
    hashed = rules.withColumn("_rule_digest", _digest(F.col("_rule_host"), F.col("_rule_path"))).withColumn(
        "_prefix", F.substring("_rule_digest", 1, PREFIX_DIGITS)
    )
    name = F.concat("_rule_host", "_rule_path")
    best = (
        found.join(hashed, "_prefix")
        .where(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            F.length(name).alias("chars"), (F.col("_rule_verdict") == "block").alias("blocks"),
            name.alias("rule"), F.col("_rule_verdict").alias("verdict"),
        )).alias("_best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *judged.columns,
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
