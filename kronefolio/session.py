"""SparkSession setup and configuration for these jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs and streaming micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# For each (session, config key): the original value, followed by the override from each active context.
_conf_overrides: dict[tuple[str, str], dict[object, str]] = {}
_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("kronefolio")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks in different threads may overlap. A setting's original value is restored only when the last one exits.
    """
    token = object()
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        for key, value in values.items():
            previous_value = spark.conf.get(key)
            spark.conf.set(key, value)
            _conf_overrides.setdefault((session_id, key), {None: previous_value})[
                token
            ] = value
    try:
        yield
    finally:
        with _lock:
            for key in values:
                overrides = _conf_overrides[session_id, key]
                del overrides[token]
                if len(overrides) == 1:
                    del _conf_overrides[session_id, key]
                spark.conf.set(key, next(reversed(overrides.values())))
