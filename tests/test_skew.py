"""Jobs on tables with one hot club and one hot player, against their SQL statements.

The tables are built by the test from the smallest table set: a made-up club
gets about a third of all player lines (with ties, NULL ratings and repeated
lines), and one player gets about a third of all change rows (with exact
repeats and rows delivered late, after newer changes).
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from squadflow import streaming
from squadflow.plans import  sql_statement
from squadflow.streaming.hourly_changes import stream_hourly_change_counts

from .compare import assert_same_rows, duckdb_rows
from .conftest import data_folder


@pytest.fixture(scope="module")
def skewed(spark):
    src = data_folder("sf0.001")
    out = tempfile.mkdtemp(prefix="squadflow-skew-")
    # Store change times as UTC-adjusted microsecond timestamps, as the given tables do.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    raw = spark.read.parquet(f"{src}/roster_raw.parquet")
    hot = raw.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(2)))).select(
        *[
            (F.col("id") + F.col("_k") * 1_000_000_000).alias("id") if c == "id"
            else F.lit("Hot FC").alias("club") if c == "club"
            else F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("overall")).alias("overall")
            if c == "overall" else F.col(c)
            for c in raw.columns
        ]
    )
    repeats = hot.where(F.col("id") % 5 == 0)
    raw.unionByName(hot).unionByName(repeats).write.parquet(f"{out}/roster_raw.parquet")

    changes = spark.read.parquet(f"{src}/roster_deltas.parquet")
    hot_id = changes.groupBy("id").count().orderBy(F.desc("count"), "id").first()["id"]
    template = changes.where(F.col("id") == hot_id).limit(1)
    burst = template.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(600)))).withColumn(
        "updated_at", F.col("updated_at") + F.make_interval(mins=F.col("m").cast("int") * 97)
    ).withColumn(
        "delta_date",
        F.date_add(F.to_date("updated_at"), F.when(F.col("m") % 9 == 0, F.lit(3)).otherwise(F.lit(0))),
    ).withColumn(
        "club", F.when(F.col("m") % 4 == 0, F.lit("Hot FC")).otherwise(F.col("club"))
    ).drop("m").select(*changes.columns)
    doubled = burst.where(F.minute("updated_at") % 10 == 0)
    changes.unionByName(burst).unionByName(doubled).write.parquet(f"{out}/roster_deltas.parquet")
    spark.read.parquet(f"{src}/formations.parquet").write.parquet(f"{out}/formations.parquet")
    return out


def test_stream_over_a_folder_table_under_skew(spark, skewed):
    expected = duckdb_rows(skewed, streaming.sql_statement("stream_hourly_change_counts"))
    assert_same_rows(stream_hourly_change_counts(spark, skewed), expected)
