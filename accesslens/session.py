"""Helpers for creating Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These only affect performance and display. Jobs produce the same results on any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning overhead: a load runs dozens of small plans, and a stream repeats them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("accesslens")
        .config(map=merged_settings)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone `spark` and apply `settings` to the clone, without affecting other jobs."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for name, value in {**dict(inherited_settings), **settings}.items():
        if name in settings or new_session.conf.isModifiable(name):
            new_session.conf.set(name, str(value))
    return new_session


@contextmanager
def as_active(spark: SparkSession) -> Iterator[SparkSession]:
    """Temporarily make `spark` this thread's active session, for calls that use it implicitly."""
    jvm_session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        yield spark
    finally:
        if previous_session.isDefined():
            jvm_session_class.setActiveSession(previous_session.get())
        else:
            jvm_session_class.clearActiveSession()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave cores idle.

    Returns results in input order. Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
