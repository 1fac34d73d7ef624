"""Helpers to build and configure Spark sessions and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    # Optimize skewed joins even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small batch can span a hundred date partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}
_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("meterlake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def smallest_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, in bytes."""
    context = spark.sparkContext._jsc.sc()
    driver_heap = spark._jvm.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() * 2**20)
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults for config keys that are not already set. These do not affect results."""
    defaults = dict(_DEFAULT_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            4 * spark.sparkContext.defaultParallelism
        )
        # Parallel partition discovery launches a Spark job, which is only worth the overhead on a cluster.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that one can start while another's last tasks finish.

    Results are returned in input order. If any action fails, the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
