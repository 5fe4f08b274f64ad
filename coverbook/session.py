"""Spark session setup for the CLI, and concurrent execution of actions within one session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings don't affect results, so the jobs also run in an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load writes only a few daily partitions, so concurrent writers can skip the pre-write sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tables have one folder per day, and listing a single folder is too cheap to justify a task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streams run the same plans in every micro-batch; these two settings avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Additional actions are queued, which caps the thread count when running one job per day.
MAX_CONCURRENT_ACTIONS = 16


def create_session(
    app_name: str = "coverbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and catalog are configured by the deployment."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(
        max_workers=min(len(actions), MAX_CONCURRENT_ACTIONS)
    ) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
