"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1000


def number_rows(df: DataFrame, keys: list[str], order: Column, name: str, total: int | None = None) -> DataFrame:
    """Add ``name``: each row's position from 0 among the rows with equal ``keys``.

    ``keys`` must not be null and ``order`` is a long hash that spreads the
    rows.  Rows are numbered inside small hash buckets, and each bucket
    starts where the one before it ended, so no task sees a whole group.
    Rows with equal hashes get neighbouring positions in no stated order.
    ``total`` is the number of rows, if the caller knows it.
    """
    buckets = (df.count() if total is None else total) // ROWS_PER_BUCKET + 1
    rows = df.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    return (
        rows.join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
        .select(*df.columns, name)
    )
