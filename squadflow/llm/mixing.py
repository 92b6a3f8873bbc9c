"""Mixing sources to target weights by fitting word budgets with a bounded knapsack."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadflow.llm.numbering import number_rows
from squadflow.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
RESERVED_DOCUMENTS = 8  # part of the budget that is left to the exact fit, in documents of median length


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``most`` times its
    source's words: what is above goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weighted = sizes.select(
        "*",
        F.get(F.array(*map(F.lit, weights)), turn).alias("_weight"),
        (most * F.col("source_size")).alias("_ceiling"),
    ).withColumn("_full_at", F.col("_ceiling") / F.col("_weight"))
    # Sources fill up in the order of _full_at.  With the first ones full, the
    # level is what each unit of weight gets of the rest.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    level = (budget - F.coalesce(F.sum("_ceiling").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    found = weighted.withColumn("_level", level).withColumn("_place", F.row_number().over(filling))
    first_open = F.when(F.col("_level") <= F.col("_full_at"), F.struct("_place", "_level"))
    found = found.withColumn("_level", F.min(first_open).over(Window.partitionBy())["_level"])
    return found.select(
        *sizes.columns, F.coalesce(F.least("_ceiling", F.col("_level") * F.col("_weight")), "_ceiling").alias("target")
    )


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    All lengths first give the same share of their documents, rounded down, and then
    one more each in seeded order, down to a reserve of more than twice the longest document.  A bounded
    knapsack over the documents left finds those whose words come nearest to the reserve.  Lengths must be above zero.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), dtype=np.int64)
    if 2 * budget > total:  # the fewer documents are fitted, the more are free for the knapsack
        return counts.astype(np.int64) - fit_lengths(lengths, counts, total - budget)
    reserve = 2 * int(lengths.max()) + RESERVED_DOCUMENTS * int(np.median(lengths))
    taken = np.floor(counts * (max(0, budget - reserve) / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    turns = np.random.default_rng(len(lengths)).permutation(len(lengths))
    turns = turns[(counts - taken)[turns] > 0]
    more = turns[np.cumsum(lengths[turns]) <= left - reserve]
    taken[more] += 1
    left -= int(lengths[more].sum())
    free = counts - taken

    top = 2 * left  # taking nothing is as near as that
    reached = np.zeros(top + 1, dtype=bool)
    reached[0] = True
    by = np.full(top + 1, -1, dtype=np.int64)
    pieces: list[tuple[int, int]] = []
    for i in turns[free[turns] > 0]:
        rest, step = min(int(free[i]), top // int(lengths[i])), 1
        while rest and not reached[left]:
            n = min(step, rest)
            words = n * int(lengths[i])
            new = np.flatnonzero(reached[: top + 1 - words] & ~reached[words:]) + words
            reached[new] = True
            by[new] = len(pieces)
            pieces.append((int(i), n))
            rest, step = rest - n, step * 2
        if reached[left]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, n = pieces[by[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // size) if size else 0
    rows = rows.sort_values("size").assign(_passes=passes, _extra=0)
    worded = rows["size"].to_numpy() > 0
    lengths, counts = (rows[name].to_numpy()[worded] for name in ("size", "docs"))
    rows.loc[worded, "_extra"] = fit_lengths(lengths, counts, round(target - passes * size))
    return rows


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Decide how many copies of each document a mix takes, so that sources meet their target words.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``.  A
    source repeats all its documents for every whole time that its words fit its target
    (see ``source_targets``); the rest is fitted by document length
    (see ``fit_lengths``), and seeded hashes say which documents of a length are
    taken once more.  Reruns agree.

    Null sources form one source.  Null, empty and blank texts have no words and
    are copied as often as their source is repeated whole.  Repeated rows count
    each time.  An empty table gives no rows.  Columns of ``docs`` that have the
    names of the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(
        *kept,
        word_count(F.col(text)).alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"),
    )
    lengths = stored(rows.groupBy("_source", "size").agg(F.count("*").alias("docs")), "mixing")
    sizes = lengths.groupBy("_source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("_source") != "", F.substring("_source", 2, 2**31 - 1)))
    targets = source_targets(named, weights, share, most).drop("source")
    plan = lengths.join(targets, "_source").groupBy("_source").applyInPandas(
        _plan_source,
        "_source string, size long, docs long, source_size long, target double, _passes long, _extra long",
    )
    plan = stored(plan.drop("docs"), "mixing")
    seeded = F.xxhash64(F.lit(seed), *[c for c, kind in docs.dtypes if c in kept and "map<" not in kind])
    numbered = number_rows(rows, ["_source", "size"], seeded, "_turn", total=docs.count())
    copies = F.col("_passes") + (F.col("_turn") < F.col("_extra")).cast("int")
    return numbered.join(plan, ["_source", "size"]).select(
        *kept, "size", "source_size", "target", copies.cast("int").alias("copies")
    )
