"""Spark session setup, configuration defaults and parallelism helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that reduce per-job overhead, which a stream incurs in every micro-batch.
LOW_OVERHEAD_CONF = {
    # Capturing the Python call site of every expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in a cloned session. An isolated class loader is only needed for
    # session-scoped JARs and would force all generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default of 100 classes is too small to reuse generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the CLI. Master and sizing come from ``spark-submit`` or ``conf``."""
    defaults = LOW_OVERHEAD_CONF | {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(conf or {})
    )
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any that the user has set.

    Contexts may overlap across threads. Each setting is reference-counted and unset when the last
    context using it exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _defaults_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _defaults_ref_counts[spark, key] += 1
            spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    All actions run to completion before the first error is propagated.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
