"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These affect performance only, never results.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile longer methods, and whole-stage codegen easily exceeds this limit on wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Additional settings for survey jobs. These don't affect results either.
SURVEY_SETTINGS = {
    **PREFERRED_SETTINGS,
    # A run persists a table after every stage, so the size of these tables determines its disk usage.
    "spark.sql.parquet.compression.codec": "zstd",
    # Large enough for code columns. Amounts are high-cardinality, and dictionary-encoding them slows wide writes.
    "parquet.dictionary.page.size": "65536",
    # Answers and sparse rows take about 15x more space in a sort or hash table than in Parquet.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Streaming state grows with the number of survey returns, so store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = PREFERRED_SETTINGS
) -> list[str]:
    """Apply the ``defaults`` that are not already set on the session, and return the keys applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def tuned_for_streaming(
    spark: SparkSession, state_partitions: int | None = None, least: int = 1
) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query started in this context keeps them for its lifetime.

    The state store uses ``state_partitions`` partitions if given. Otherwise it uses the session's configured shuffle
    partition count, or one partition per core if that is unset, with a minimum of ``least``.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    applied_keys = apply_session_defaults(spark, STATE_STORE_SETTINGS)
    default_partitions = int(
        original_partitions or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(
        SHUFFLE_PARTITIONS_KEY, state_partitions or max(default_partitions, least)
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
        if original_partitions is None:
            spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def session_builder(app_name: str = "grossup") -> SparkSession.Builder:
    """Return a session builder for these jobs. The master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that short stages don't leave the cluster idle.

    Results are returned in argument order. If any action fails, the first exception in that order is raised
    after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def compute_once[T](cache: dict[str, Future], key: str, compute: Callable[[], T]) -> T:
    """Compute and cache the value for ``key`` once. Concurrent callers block and share the result or exception."""
    new_future = Future()
    cached_future = cache.setdefault(key, new_future)
    if cached_future is new_future:
        try:
            cached_future.set_result(compute())
        except BaseException as error:
            cached_future.set_exception(error)
    return cached_future.result()
