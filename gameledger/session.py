"""Session-level settings the jobs rely on: the shared folder for written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate and warehouse tables under it, so they survive the
    loss of any executor.  Where it is unset, the session's warehouse folder,
    which all executors share too, takes its place.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/gameledger/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    This cuts the lineage like a checkpoint, but computes ``df`` once (a
    reliable RDD checkpoint computes it a second time to save it) and keeps
    the columnar layout, so later reads prune columns and push filters.
    ``path`` must be a fresh folder under the shared folder; ``options`` are those
    of Spark's Parquet writer.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Materialize ``df`` in a fresh folder of the shared folder (see ``materialize``)."""
    return materialize(df, new_run_folder(df.sparkSession, job), **options)


# A sort or hash table of this many log lines stays well within a task's share of memory.
LINES_OF_TASK = 200_000


@contextmanager
def small_tasks(spark: SparkSession, lines: int) -> Iterator[None]:
    """Let shuffles inside the block deal ``lines`` wide rows to tasks that needn't spill them.

    A fixed number of shuffle partitions gets larger tasks as a table grows, until each
    writes its rows to disk again for every sort.  The session's settings return afterwards.
    """
    width, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: value for key, value in spark.conf.getAll.items() if key in (width, size)}
    spark.conf.set(width, str(max(int(spark.conf.get(width)), lines // LINES_OF_TASK)))
    spark.conf.set(size, "16m")
    try:
        yield
    finally:
        for key in (width, size):
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


# Runtime settings for large inputs: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions, and splits skewed ones;
# scan and shuffle partitions target a size that fits executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state on local disk with its changes in the checkpoint, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set the runtime SQL settings the jobs are designed for.

    ``shuffle_partitions`` is the initial shuffle width; with adaptive
    execution it is an upper bound that small stages coalesce from, so on a
    large cluster it can be set to a few times the total core count.
    """
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
