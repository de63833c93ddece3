"""Helpers for persisting intermediate results to shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import is_local_mode, session_defaults
from newsloom.sources.files import NO_SIDECAR_FILES, SharedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Checkpointed results are expensive to compute, so even a few megabytes justify several tasks.
_CHECKPOINT_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k"
}

# Upstream shuffle files are not read again once a result is written, so Spark can delete them.
_MATERIALIZE_DEFAULTS = _CHECKPOINT_DEFAULTS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="newsloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return SharedFolder(spark, get_shared_root(spark)).temporary_subfolder(
        f"newsloom-{purpose}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_shared_root(rows.sparkSession)
    with session_defaults(rows.sparkSession, _CHECKPOINT_DEFAULTS):
        return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics,
    which Spark uses to decide whether to broadcast it.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    with session_defaults(rows.sparkSession, _MATERIALIZE_DEFAULTS):
        rows.write.options(**NO_SIDECAR_FILES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
