"""Money shorthand such as ``€110.5M`` or ``€750K`` as amounts in thousands.

Rule: take the first unsigned decimal number in the text (digits, optionally
a dot and more digits).  Multiply by 1000 when the text's last character is a
capital ``M``; otherwise the number already means thousands, with or without a
``K``.  Text without digits, empty text and NULL give NULL.  So ``€12.5M`` is
12500, ``€500`` is 500, ``€2m`` is 2, ``€1,200K`` is 1 (a comma ends the
number) and ``-€3M`` is 3000 (the sign is not part of the number).  No
currency is converted.

The number is scaled in decimal, so ``€16.1M`` is exactly 16100, and only the
result is a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first unsigned decimal number in a money text.
NUMBER_PATTERN = r"\d+(\.\d+)?"

# Money exactly as the feed should write it; everything else could be misread.
WELL_WRITTEN = r"^€[0-9]+(\.[0-9]+)?[KM]\z"

_EXACT = "decimal(27,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_thousands(text: str | Column) -> Column:
    """Amount in thousands (double) parsed from a money text column."""
    t = _col(text)
    digits = F.regexp_extract(t, NUMBER_PATTERN, 0)
    millions = t.endswith("M")
    exact = F.when(millions, digits.try_cast(_EXACT) * F.lit(1000)).otherwise(
        digits.try_cast(_EXACT)
    )
    # Numbers too long for the exact path still parse, as doubles.
    approx = F.when(millions, digits.try_cast("double") * F.lit(1000.0)).otherwise(
        digits.try_cast("double")
    )
    return F.coalesce(exact.cast("double"), approx)


def money_units(thousands: str | Column) -> Column:
    """Amount in currency units from an amount in thousands, scaled in decimal."""
    c = _col(thousands)
    return F.coalesce((c.try_cast("decimal(30,9)") * F.lit(1000)).cast("double"), c.cast("double") * 1000.0)


def exact_sum(amount: str | Column) -> Column:
    """Sum of a double amount column, added in decimal and returned as double.

    Amounts parsed from shorthand have at most a few decimals, so adding them
    as decimals gives the same total in any order and on any partitioning.
    Amounts too long for a decimal are added as doubles.
    """
    exact = _col(amount).try_cast("decimal(30,9)")
    longer = F.sum(F.when(exact.isNull(), _col(amount)))
    return F.coalesce(F.sum(exact).cast("double") + F.coalesce(longer, F.lit(0.0)), longer)
