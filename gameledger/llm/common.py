"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
import sys
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gameledger.session import staged


NO_ID = -(1 << 63)
"""Stands for a NULL id where ids go through numpy, which has no NULL."""


def filled_id(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID)).alias(column)


def own_id(column: str = "doc_id") -> Column:
    """Undo ``filled_id``."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def whole_text(column: str = "text") -> Column:
    """The text column with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_total(df: DataFrame, value: str, by: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``by``.

    A plain window would sort each ``by`` group in one task.  Here the rows are
    range-partitioned by ``by`` and ``order``, so a large group spreads over many
    tasks; each part is summed, and its base is the sum of the parts before it.
    ``order`` must put the rows of a group in a total order, ``by`` must hold no
    NULL, and ``df`` should be a stored table, since it is read twice.
    """
    ranged = df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id())
    ranged = staged(ranged, "ranged")
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        ranged.groupBy("_part", *by)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_base", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .drop("_sum")
    )
    within = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(bases, ["_part", *by])
        .withColumn(name, F.col("_base") + F.sum(value).over(within) - F.col(value))
        .drop("_part", "_base")
    )


def worker_memory() -> dict:
    """What a Python worker remembers from one task to the next."""
    return vars(sys.modules.setdefault("_gameledger_worker", ModuleType("_gameledger_worker")))


def forget_words() -> None:
    """Free what the token writer left in this worker, for tasks that need the memory."""
    if worker_memory().pop("encoder", None):
        return_free_memory()


def return_free_memory() -> None:
    """Return to the system what this worker has freed.

    A worker outlives its tasks, and the executor may start more of them than it has
    cores; the allocators would keep the freed memory in each.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python workers in small batches, so that long ones fit in memory.

    Sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` for the session unless it
    is lower already.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
