"""Bounded-memory sketches over large tables.

``heavy_hitters`` finds the keys that make up at least a given share of all
rows in one pass with memory bounded per task.  Each partition builds a
Misra-Gries summary of at most ``capacity`` counters (mergeable summaries,
Agarwal et al., 2012): counts of an Arrow batch are added to the counters and,
whenever more than ``capacity`` remain, the (capacity+1)-th largest count is
subtracted from all of them and non-positive counters are dropped.  Partition
summaries are merged by adding counters per key in an ordinary Spark
aggregate.  Every merged count underestimates the true count by at most
N / (capacity + 1), where N is the number of rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadflow.session import stored


def _summarise(key: str, capacity: int):
    def run(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[key].dropna().value_counts()
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        items = pd.array(counters.index, dtype="Int64")
        out = pd.DataFrame({"item": items, "count": counters.to_numpy(dtype="int64")})
        # One extra row with a NULL item carries the partition's row count.
        total = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def heavy_hitters(
    df: DataFrame, key: str, support: float, slack: float, out: str = "rows_estimate"
) -> DataFrame:
    """Keys with at least ``support * N`` rows, none with fewer than ``(support - slack) * N``.

    ``key`` must be an integer column.  Returns (key, estimate) where the
    estimate is within ``slack / 2 * N`` below the true count.  Memory per
    task is bounded by the summary capacity, ``ceil(2 / slack)`` counters.
    """
    capacity = math.ceil(2.0 / slack)
    eps = 1.0 / (capacity + 1)
    summaries = df.select(F.col(key).cast("long").alias(key)).mapInPandas(
        _summarise(key, capacity), "item long, count long"
    )
    # The summaries are small (capacity rows per partition); storing them
    # keeps the single pass over the data when they are read twice.
    summaries = stored(summaries, "heavy-hitters")
    n = summaries.where(F.col("item").isNull()).select(F.sum("count")).scalar()
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias(out))
    keep = merged.where(F.col(out) >= (F.lit(support - eps) * n))
    return keep.select(F.col("item").alias(key), out)
