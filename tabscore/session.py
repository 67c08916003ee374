"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets have lower JVM-to-Python latency than TCP, which matters when running many short jobs. They are
# not enabled by default on a cluster, where working directory paths can exceed the socket path length limit.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tabscore").config(
        map={**SESSION_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> Iterator[Result]:
    """Apply ``func`` to each item on up to ``parallelism`` threads, and yield the results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller's Spark jobs cancels theirs too.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions, len(actions)))
