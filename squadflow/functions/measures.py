"""Body measures in the feed's imperial text, converted to metric units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CM_PER_INCH = 2.54
KG_PER_POUND = 0.45359237

FEET_INCHES = r"^([0-9]+)'([0-9]+)$"
POUNDS = r"^([0-9]+)lbs$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def height_cm(text: str | Column) -> Column:
    """``5'11`` as centimetres: (feet * 12 + inches) * 2.54; other text gives NULL."""
    t = _col(text)
    feet = F.regexp_extract(t, FEET_INCHES, 1).try_cast("long")
    inches = F.regexp_extract(t, FEET_INCHES, 2).try_cast("long")
    return F.when(t.rlike(FEET_INCHES), (feet * 12 + inches) * F.lit(CM_PER_INCH))


def weight_kg(text: str | Column) -> Column:
    """``172lbs`` as kilograms; other text gives NULL."""
    t = _col(text)
    pounds = F.regexp_extract(t, POUNDS, 1).try_cast("long")
    return F.when(t.rlike(POUNDS), pounds * F.lit(KG_PER_POUND))
