"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from billsentry.session import default_settings
from billsentry.storage.folders import Folder, generate_unique_name

# Without this, AQE cannot coalesce or split the partitions of a cached result.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Without this, shuffle files stay on executor disks until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billsentry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, for use when the caller specifies no output location."""
    return f"{get_scratch_root(spark)}/{prefix}-{generate_unique_name()}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a scratch subfolder that is deleted when the application exits."""
    return Folder(spark, get_scratch_root(spark)).temporary_child()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a cache, the result survives executor loss; unlike a checkpoint, it supports column
    pruning and gives the planner accurate size statistics. It is kept until the application exits.
    ``options`` are passed to Spark's Parquet writer.
    """
    path = create_temp_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
