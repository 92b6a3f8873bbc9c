"""Hourly change counts from the change files, read as a stream.

Change files land in a folder; Structured Streaming picks up each new file
once.  Every change row is assigned to the UTC hour of its ``updated_at``, so
a late file still counts in the hour the change happened.  Per hour the job
reports distinct changes (a repeated row counts once) and distinct players.

No row is dropped for lateness, so there is no watermark: the state holds
the distinct (player, change time) keys and (hour, player) keys seen so far.
It lives in the query's checkpoint, so a restarted query resumes with its
counts instead of starting over.  Each micro-batch rewrites the complete
result table; for large state, run the session with the RocksDB state store
provider.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadflow.session import checkpoint_root
from squadflow.sources.tables import ROSTER_DELTAS, table_path

STATE_VERSION = "v1"


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Streaming aggregation: per UTC hour of ``updated_at``, distinct changes and players."""
    distinct = changes.select("id", "updated_at").dropDuplicates(["id", "updated_at"])
    hours = distinct.select(F.window("updated_at", "1 hour").alias("w"), "id")
    per_change = hours.select("w", F.lit(1).alias("c"), F.lit(0).alias("p"))
    per_player = hours.dropDuplicates(["w", "id"]).select("w", F.lit(0).alias("c"), F.lit(1).alias("p"))
    both = per_change.unionByName(per_player)
    return both.groupBy("w").agg(
        F.sum("c").cast("long").alias("changes"), F.sum("p").cast("long").alias("players")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "changes", "players"
    )


def run_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    output: str,
    file_glob: str | None = None,
) -> DataFrame:
    """Process every change file not yet seen and return the hourly counts so far.

    ``checkpoint`` keeps the stream's offsets and aggregation state across
    restarts; ``output`` receives the complete result table after every
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    changes = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        hourly_counts(changes).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(output)
    except AnalysisException:
        # No file has arrived yet, so no micro-batch has written a result.
        return spark.createDataFrame([], hourly_counts_schema())


def hourly_counts_schema() -> str:
    return "window_start timestamp, window_end timestamp, changes long, players long"


def stream_hourly_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct changes and players of a folder's change files, as a resumable stream.

    The stream's checkpoint and result table live below the session's
    checkpoint folder, under a name derived from the source folder, so a
    later run over the same folder resumes from the saved state.
    """
    source = table_path(folder, ROSTER_DELTAS)
    schema = spark.read.parquet(source).schema
    version = ""
    if _is_local_file(source):  # a file replaced under the same name starts a new state
        facts = os.stat(urlparse(source).path)
        version = f"-{facts.st_size}-{facts.st_mtime_ns}"
    tag = hashlib.sha1((source + version).encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/streams/hourly_change_counts-{STATE_VERSION}-{tag}"
    # A table stored as one file is picked out of its folder by name; a table
    # stored as a folder of files (as Spark writes it) is streamed directly.
    name = f"{ROSTER_DELTAS}.parquet"
    stream_dir, glob = (folder.rstrip("/"), name) if _is_local_file(source) else (source, None)
    return run_hourly_counts(spark, stream_dir, schema, f"{base}/checkpoint", f"{base}/result", glob)


def _is_local_file(path: str) -> bool:
    """True for a single file on local disk; tables on shared storage are folders."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)
