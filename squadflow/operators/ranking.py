"""Ranking, top-k and leader operators that never gather a group in one task.

Three ideas carry the module:

* **Rank on levels, not rows.**  A dense rank inside a group depends only on
  the group's distinct scores.  ``rank_within`` reduces rows to
  ``(group, score, count)`` levels with a partial aggregate, ranks the levels
  (a few per group), and joins the ranks back.  A club holding a third of all
  players costs one level per distinct rating, not one window over its rows.
* **Global orders by range.**  ``global_row_number`` range-partitions rows,
  numbers them inside each partition and adds per-partition offsets computed
  from one count per partition, so a ranking over millions of clubs runs on
  all executors instead of in one window task.
* **Leaders by aggregate.**  ``top_per_group`` and ``compare_leaders`` pick
  arg-max rows with ``min_by`` over an ordering struct; the aggregate has a
  map-side partial step, so no sort and no single-task window is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadflow.session import stored


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Globally sort a table (range-partitioned sort)."""
    return df.orderBy(*by)


def top_rows(
    df: DataFrame,
    measure: str | Sequence[str | Column],
    tiebreak: Sequence[str | Column] = (),
    k: int = 1,
) -> DataFrame:
    """The first ``k`` rows: largest ``measure`` first, ties by ``tiebreak`` ascending.

    ``measure`` may also be a full list of sort expressions.  Planned as
    ``TakeOrderedAndProject``: each partition keeps its own top ``k`` and
    only those rows meet in the final merge.
    """
    if isinstance(measure, str):
        order = [F.desc(measure), *[F.asc(t) if isinstance(t, str) else t for t in tiebreak]]
    else:
        order = list(measure)
    return df.orderBy(*order).limit(k)


def max_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose measure equals the largest non-NULL value of the measure.

    The maximum is a scalar subquery over a partial aggregate; rows are then
    filtered where they are, without a shuffle.  Empty or all-NULL input
    gives no rows.
    """
    top = df.select(F.max(measure)).scalar()
    return df.where(F.col(measure) == top)


def levels(df: DataFrame, keys: Sequence[str], score: str, count_col: str = "_level_rows") -> DataFrame:
    """Distinct (keys, score) combinations with their row counts (NULL score included)."""
    return df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias(count_col))


def rank_levels(lv: DataFrame, keys: Sequence[str], score: str, out: str = "rank") -> DataFrame:
    """Dense rank of each level within its group, best score first, NULL last."""
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(score))
    return lv.withColumn(out, F.dense_rank().over(w))


def rank_within(df: DataFrame, keys: Sequence[str], score: str, out: str = "rank") -> DataFrame:
    """Dense rank per group, best score first, NULL scores ranked last together.

    Computed on levels and joined back on ``(keys, score)`` with NULL-safe
    equality, so every input row keeps its place and gets its rank.
    """
    cols = [*keys, score]
    ranked = rank_levels(levels(df, keys, score), keys, score, out).drop("_level_rows")
    ranked = ranked.withColumnsRenamed({c: f"_r_{c}" for c in cols})
    cond = [df[c].eqNullSafe(ranked[f"_r_{c}"]) for c in cols]
    return df.join(ranked, cond).drop(*[f"_r_{c}" for c in cols])


def select_by_quota(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    score: str,
    quota: str | Mapping[str, int],
    out: str = "rank",
) -> DataFrame:
    """Rows ranked within (keys, slot) whose dense rank is at most the slot's quota.

    Ties are admitted, so a slot may take more rows than its quota, and an
    empty slot stays empty.  ``quota`` is a column holding each row's slot
    quota, or a mapping from slot to quota (slots not in it select nothing).
    """
    ranked = rank_within(df, [*keys, slot], score, out)
    if isinstance(quota, str):
        limit = F.col(quota)
    else:
        limit = F.try_element_at(recode_map({k: str(v) for k, v in quota.items()}), F.col(slot)).cast("int")
    return ranked.where(F.col(out) <= limit)


def selected_levels(
    df: DataFrame, keys: Sequence[str], slot: str, score: str, quota: str, out: str = "rank"
) -> DataFrame:
    """The selection of ``select_by_quota`` as levels: (keys, slot, score, rows, rank).

    Enough to compute per-group counts and means without touching the rows
    again.
    """
    lv = df.groupBy(*keys, slot, score).agg(
        F.count(F.lit(1)).alias("rows"), F.max(quota).alias("_quota")
    )
    ranked = rank_levels(lv, [*keys, slot], score, out)
    return ranked.where(F.col(out) <= F.col("_quota")).drop("_quota")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
    carry: Sequence[str],
) -> DataFrame:
    """The first row of each group under an ordering, as one aggregate.

    ``order`` lists ``(column, descending)`` pairs; rows with a NULL in an
    ordering column never win.  ``carry`` names the columns to return from the
    winning row.  Implemented with ``min_by`` over an ordering struct, which
    has a map-side partial step.
    """
    parts = []
    valid = F.lit(True)
    for name, desc in order:
        c = F.col(name)
        valid = valid & c.isNotNull()
        parts.append((-c if desc else c).alias(name))
    key = F.when(valid, F.struct(*parts))
    winner = F.min_by(F.struct(*[F.col(c) for c in carry]), key)
    agg = df.groupBy(*keys).agg(winner.alias("_w")) if keys else df.agg(winner.alias("_w"))
    return agg.where(F.col("_w").isNotNull()).select(*keys, "_w.*")


def compare_leaders(
    df: DataFrame, key: str, first: str, second: str
) -> DataFrame:
    """Leader under each of two measures, ties to the smallest key, and whether they match.

    One aggregate computes both arg-max rows; groups whose measure is NULL
    cannot lead.  Empty input gives no rows.
    """
    def leader(measure: str) -> Column:
        m = F.col(measure)
        return F.min_by(F.struct(F.col(key).alias("k"), m.alias("v")),
                        F.when(m.isNotNull(), F.struct(-m, F.col(key))))

    row = df.agg(leader(first).alias("a"), leader(second).alias("b"))
    return row.where(F.col("a").isNotNull() | F.col("b").isNotNull()).select(
        F.col("a.k").alias(f"{first}_leader"),
        F.col("a.v").alias(first),
        F.col("b.k").alias(f"{second}_leader"),
        F.col("b.v").alias(second),
        (F.col("a.k") == F.col("b.k")).alias("same"),
    )


def rank_rows_in_small_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank"
) -> DataFrame:
    """``row_number`` within groups whose size is bounded by a fixed domain.

    Used where a group holds one row per skill or per distinct value, never
    one row per player.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_columns(wide: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Transpose metric columns to (attribute, value) rows and keep the k largest.

    Ties go to the smaller attribute name; NULL values are dropped.  Works per
    group when ``keys`` are given (one wide row per group).
    """
    metrics = [c for c in wide.columns if c not in keys]
    long = wide.unpivot(list(keys), metrics, "attribute", "mean")
    long = long.where(F.col("mean").isNotNull())
    ranked = rank_rows_in_small_groups(long, keys, [F.desc("mean"), F.asc("attribute")])
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "attribute", "mean")


def global_row_number(
    df: DataFrame, order: Sequence[Column], out: str = "row_number", partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """Number rows 1..N in a total order without collecting them in one task.

    Rows are range-partitioned on the order, sorted within each partition and
    numbered locally from their position; one count per partition gives each
    partition's offset.  The order must be total (no ties) for the numbering
    to be deterministic.  ``kind`` is the numbers' type.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once, so that the per-partition counts and the numbering below
    # read the same rows instead of recomputing the input.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "row-number")
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the record position in the lower 33 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window and the broadcast are bounded by the
    # partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + local + 1).cast(kind)).drop(
        "_part", "_mono", "_offset"
    )


def global_dense_rank(
    df: DataFrame, score: str, out: str = "rank", descending: bool = True
) -> DataFrame:
    """Dense rank over the whole table, best first by default, NULL ranked last.

    Ranks the distinct scores with ``global_row_number`` and joins them back
    on the score (NULL-safe).  The ranked table is stored first: it is
    read twice (for its distinct scores and for the join), and reading stored
    rows is cheaper than recomputing its whole plan from the source files.
    """
    table = stored(df, "ranked")
    order = F.desc_nulls_last("_score") if descending else F.asc_nulls_last("_score")
    distinct = table.select(F.col(score).alias("_score")).distinct()
    ranks = global_row_number(distinct, [order], out)
    return table.join(ranks, table[score].eqNullSafe(ranks["_score"])).drop("_score")


def recode_map(mapping: Mapping[str, str]) -> Column:
    """A literal map column from a Python mapping."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
