"""SparkSession helpers for session creation, scoped configuration, caching and concurrent actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_ACTIVE_CONTEXT_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULTS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("orderlake").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for the config keys that the user has not set.

    Contexts may overlap across threads. Each key is reference-counted and unset when its last context exits.
    """
    with _DEFAULTS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _ACTIVE_CONTEXT_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, str(defaults[key]))
            _ACTIVE_CONTEXT_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in managed_keys:
                _ACTIVE_CONTEXT_COUNTS[spark, key] -= 1
                if not _ACTIVE_CONTEXT_COUNTS[spark, key]:
                    del _ACTIVE_CONTEXT_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    with session_defaults(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large jobs leave idle.

    All actions finish before any exception is propagated.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
