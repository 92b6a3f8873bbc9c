"""The roster tables as stored: one Parquet dataset per table in a folder.

* ``roster_raw``    -- the base player file, one line per player as exported.
* ``roster_deltas`` -- daily change files: a player's whole new row, with the
  file day (``delta_date``) and the change time (``updated_at``, UTC).
* ``formations``    -- line-up rules: eligible positions, slots and quotas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadflow.sources.files import scan_parquet

ROSTER_RAW = "roster_raw"
ROSTER_DELTAS = "roster_deltas"
FORMATIONS = "formations"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))


def roster_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The base player file, with every column that any of its files has."""
    return scan_parquet(spark, table_path(folder, ROSTER_RAW))


def roster_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The change files, with every column that any of them has."""
    return scan_parquet(spark, table_path(folder, ROSTER_DELTAS))


def formations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FORMATIONS)
