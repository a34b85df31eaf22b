"""Spark session setup, temporary config overrides and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

# Keyed by (session ID, config name): the number of active ``setting`` overrides and the value to restore.
_active_override_counts: Counter[tuple[str, str]] = Counter()
_original_settings: dict[tuple[str, str], str | None] = {}
_SETTINGS_LOCK = Lock()


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("unspent").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(
    spark: SparkSession, name: str, value: str | Callable[[str | None], str]
) -> Iterator[None]:
    """Temporarily override a session config. Other threads see the override, so use it only for tuning.

    When overrides overlap across threads, the original value is restored after the last one exits.
    ``value`` may be a function of the current value, so an override can account for other active ones.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    with _SETTINGS_LOCK:
        if not _active_override_counts[key]:
            _original_settings[key] = spark.conf.get(name)
        spark.conf.set(name, value(spark.conf.get(name)) if callable(value) else value)
        _active_override_counts[key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _active_override_counts[key] -= 1
            if not _active_override_counts[key]:
                del _active_override_counts[key]
                if (original_value := _original_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def get_original_setting(spark: SparkSession, name: str) -> str | None:
    """Return a session config value, ignoring any active ``setting`` overrides."""
    with _SETTINGS_LOCK:
        return _original_settings.get(
            (spark._jsparkSession.sessionUUID(), name), spark.conf.get(name)
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for all items in the caller's job group, and return the results keyed by item."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
