"""File sources and sinks: CSV in, Parquet in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV file or folder with a header row.

    With a schema the read is a single pass and types cannot drift between
    files; without one Spark infers the types, which costs an extra pass.
    """
    reader = spark.read.option("header", True).option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row as they are: every column is text, spaces included.

    Quoted values may hold line breaks.  Folders named ``column=value`` add that column, as text too.
    """
    names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).dtypes
    schema = ", ".join(f"`{name}` string" for name, _ in names)
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def scan_parquet(spark: SparkSession, *paths: str, merge_schema: bool = True) -> DataFrame:
    """Read Parquet under the union of the files' schemas.

    Files written at different times may add columns; those columns read as
    NULL for the older files.
    """
    return spark.read.option("mergeSchema", merge_schema).parquet(*paths)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a Parquet dataset with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
