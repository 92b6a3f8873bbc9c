"""Incremental loads: latest-row upserts and type-2 version histories.

Change feeds are skewed: one key can carry a large share of all changes.
Both operators are written so that no key is ever processed by a single
task over all its rows:

* ``upsert_latest`` finds the newest change per key with a partial
  aggregate (a hot key is reduced inside each input partition) and fetches
  the winning rows with an equi-join on (key, change time), which spreads a
  hot key over its change times.
* ``number_within`` numbers rows within a key by splitting the key's rows
  into buckets of its ordering column (for instance hours of change time),
  numbering inside each (key, bucket) and adding the sizes of the key's
  earlier buckets.  The per-key window only ever sees one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of the ordering buckets used to split a key's changes.
BUCKET_SECONDS = 3600


def upsert_latest(
    current: DataFrame, delta: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Apply a delta as a type-1 change: the newest delta row per key replaces the current row.

    Keys absent from ``current`` are inserted; nothing is deleted and no
    history is kept.  Delta rows with equal keys and equal ``order_by`` must
    be copies of one another.  The result has the columns of ``current``
    followed by the delta's extra columns (NULL for untouched rows).

    Plan: the newest ordering value per key is a narrow hash aggregate with
    a map-side partial step; the winning rows are fetched by an equi-join on
    (keys, ordering value), which spreads a key with many changes over all
    its change times; untouched current rows are an anti-join.  Columns the
    caller does not use are pruned down to the scans.
    """
    newest = delta.groupBy(*keys).agg(F.max(order_by).alias("_newest"))
    cond = [delta[k] == newest[k] for k in keys] + [delta[order_by] == newest["_newest"]]
    winners = delta.join(newest, cond, "left_semi").dropDuplicates(list(keys))
    untouched = current.join(newest.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(winners, allowMissingColumns=True)


def time_bucket(ts: str | Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Index of the fixed-width time bucket holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def number_within(
    df: DataFrame, keys: Sequence[str], order: str, bucket: Column, out: str = "n"
) -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order`` (unique within a key).

    ``bucket`` must be a monotone function of ``order`` (for instance
    ``time_bucket(order)``); it splits each key's rows so that the numbering
    work is spread over (key, bucket) groups.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    )
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset"))
    numbered = local.join(offsets, [*keys, "_bucket"])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_bucket", "_local", "_offset"
    )


def numbered_versions(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Every version of each key: (key, version_no, valid_from, columns...).

    The base row of a key (if any) is version 0 with an open start; each
    distinct change (by ``order``) follows in ``order``, numbered from 1.
    """
    distinct = changes.dropDuplicates([key, order]).select(key, order, *columns)
    numbered = number_within(distinct, [key], order, time_bucket(order, bucket_seconds), "version_no")
    base_v = base.select(
        key, F.lit(None).cast("timestamp").alias(order), *columns
    ).withColumn("version_no", F.lit(0))
    versions = numbered.unionByName(base_v).withColumnRenamed(order, "valid_from")
    return versions.select(key, "version_no", "valid_from", *columns)


def version_history(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Type-2 history: every version of each key with the interval it was current.

    Versions are those of ``numbered_versions``.  ``valid_to`` is the next
    version's ``valid_from``; the last version is current.  Consecutive
    versions are paired with an equi-join on (key, version_no), which spreads
    a hot key over all its versions.
    """
    versions = numbered_versions(base, changes, key, order, columns, bucket_seconds)
    following = versions.select(
        key, (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to")
    )
    history = versions.join(following, [key, "version_no"], "left")
    return history.select(
        key, "version_no", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *columns,
    )


def consecutive_pairs(versions: DataFrame, key: str, number: str, cols: Sequence[str]) -> DataFrame:
    """Join each version to the one before it: ``prev_<col>`` beside ``<col>``."""
    prev = versions.select(
        key, (F.col(number) + 1).alias(number), *[F.col(c).alias(f"prev_{c}") for c in cols]
    )
    return versions.join(prev, [key, number])
