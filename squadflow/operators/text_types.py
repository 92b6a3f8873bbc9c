"""Types of columns that are stored as text, decided by every value they hold.

Each value is ranked by the narrowest type that fits it, and a column's type is the highest
rank among its values.  That is a maximum, so it is computed with a partial aggregate in one pass over the
rows, for any number of files at once, and the results of two files can be merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From the narrowest type to the one that fits everything.
TYPES = ("int", "bigint", "double", "string")

WHOLE = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def type_rank(text: Column) -> Column:
    """Place in ``TYPES``, from 1, of the narrowest type that fits a text; NULL for NULL and empty text.

    Numbers are digits with an optional minus sign and, for decimals, a dot
    followed by digits.  Whole numbers beyond 64 bits are ``double``.
    """
    whole = text.rlike(WHOLE)
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(whole & text.try_cast("int").isNotNull(), 1)
        .when(whole & text.try_cast("bigint").isNotNull(), 2)
        .when(text.rlike(NUMBER), 3)
        .otherwise(4)
    )


def column_types(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, type) of every other column, NULL when all its values are missing.

    ``by`` names columns that tell the files apart.  All columns must be text.
    """
    names = [name for name in lines.columns if name not in by]
    highest = [F.max(type_rank(F.col(f"`{name}`"))).alias(name) for name in names]
    wide = lines.groupBy(*by).agg(*highest) if by else lines.agg(*highest)
    long = wide.unpivot(list(by), names, "column_name", "_rank")
    known = F.array(*[F.lit(name) for name in TYPES])
    return long.select(*by, "column_name", F.get(known, F.col("_rank") - 1).alias("type"))
