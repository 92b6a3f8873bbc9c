"""Session helpers: the shared scratch folder and a tuned session for local runs.

Jobs that must cut lineage or persist intermediate tables write below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage and must be supplied by whoever starts the session; only a
local-mode session without it gets a private folder, so tests and laptop runs
work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: set[str] = set()  # tables that stored_at wrote and discard has not deleted


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a fresh folder is created and becomes the context's checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.getCheckpointDir():
        # A context-level checkpoint folder is shared storage too; use its parent.
        root = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session"
            )
        root = tempfile.mkdtemp(prefix="squadflow-")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    Cuts lineage like a reliable checkpoint, but computes the plan once (a
    checkpoint of an uncached plan computes it twice: once to count, once to
    write) and later reads are columnar scans with pruning.
    """
    return stored_at(df, label)[0]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that run in here have this session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``stored``, with the new table's path, which ``discard`` takes."""
    path = scratch_path(df.sparkSession, label)
    # Shuffle files would otherwise stay until the driver collects garbage.
    with setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.mode("error").parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``stored_at`` wrote in this run, once nothing reads it any more."""
    if path not in _written:
        raise ValueError(f"not a table that this run stored: {path}")
    _written.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffles start with about one partition per ``partition_bytes`` of input
    and adaptive execution coalesces them towards that size after each
    stage, so partitions fit in executor memory without spilling; scans read
    splits of the same size; skewed join partitions are split at run time.
    """
    partitions = max(8, -(-input_bytes // partition_bytes))
    size = str(partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; timestamps are read and written in UTC.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("squadflow")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
