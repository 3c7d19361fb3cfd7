"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# AQE skew handling for unsalted joins. By default Spark does not split a skewed partition if that adds
# a shuffle, and only treats a partition as skewed above 256 MB and five times the median size.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# For sessions we create. A daily run compiles several hundred classes, but the codegen cache holds 100 by default.
SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str]) -> SparkSession:
    """Return the active session, or create one with ``SESSION_SETTINGS`` overridden by ``settings``."""
    builder = SparkSession.builder.appName("stallwise").config(
        map={**SESSION_SETTINGS, **settings}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """Run ``job`` on all items concurrently, so that small Spark jobs do not leave the cluster idle.

    The threads inherit the caller's job group and tags. Exceptions propagate only after all threads have finished.
    """
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
