"""Cleaning operators: projection, names, cohort filters and typed columns.

All of them are narrow transformations: no shuffle, and Catalyst collapses
chains of them into one projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadflow.functions.dates import month_day_year
from squadflow.functions.money import money_thousands, money_units


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns in the given order, or remove named ones."""
    out = df.select(*keep) if keep is not None else df
    drop = list(drop)
    return out.drop(*drop) if drop else out


def curated_names(names: Sequence[str]) -> list[str]:
    """Storage-safe names: every space becomes an underscore; case is kept.

    Raises ``ValueError`` when two source names give the same curated name.
    """
    out = [n.replace(" ", "_") for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(
                f"column names {seen[dst]!r} and {src!r} both become {dst!r}"
            )
        seen[dst] = src
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its storage-safe name (see ``curated_names``)."""
    return df.toDF(*curated_names(df.columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply presentation names, which may contain spaces; absent columns are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_cohort(
    df: DataFrame,
    members: Mapping[str, Iterable[object]] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Keep rows whose columns take listed values and that satisfy a predicate.

    ``members`` maps a column to its allowed values (exact comparison);
    ``where`` is a Column or SQL text.  Both are pushed to the Parquet scan
    when the columns come straight from it.
    """
    cond = F.lit(True)
    for col, values in (members or {}).items():
        cond = cond & F.col(col).isin(list(values))
    if where is not None:
        cond = cond & (F.expr(where) if isinstance(where, str) else where)
    return df.where(cond)


def drop_missing(df: DataFrame, col: str, sentinels: Iterable[str] = ("Null",)) -> DataFrame:
    """Remove rows whose key is NULL or a placeholder text."""
    c = F.col(col)
    sentinels = list(sentinels)
    cond = c.isNotNull()
    if sentinels:
        cond = cond & ~c.isin(sentinels)
    return df.where(cond)


def normalize_money(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Parse money shorthand columns into doubles in thousands.

    With an empty ``suffix`` the columns are replaced; otherwise the parsed
    values are added as ``<col><suffix>``.
    """
    return df.withColumns({f"{c}{suffix}": money_thousands(c) for c in cols})


def rescale(df: DataFrame, cols: Iterable[str], factor: float | int) -> DataFrame:
    """Multiply measure columns by a unit factor (1000 turns thousands into units)."""
    if factor == 1000:
        return df.withColumns({c: money_units(c) for c in cols})
    return df.withColumns({c: F.col(c) * F.lit(factor) for c in cols})


def normalize_dates(df: DataFrame, cols: Iterable[str], pattern: str | None = None) -> DataFrame:
    """Parse text columns into dates; unreadable text becomes NULL.

    Without ``pattern`` the strict ``Mon d, yyyy`` rule of ``month_day_year``
    applies; with one, Spark's datetime pattern is used as given.
    """
    if pattern is None:
        return df.withColumns({c: month_day_year(c) for c in cols})
    return df.withColumns({c: F.try_to_date(F.col(c), pattern) for c in cols})


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Fold fine categories into coarse ones; unmapped values pass through."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    lookup = F.try_element_at(F.create_map(*pairs), F.col(col))
    return df.withColumn(out or col, F.coalesce(lookup, F.col(col)))
