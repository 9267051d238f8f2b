"""Helpers for managing a Spark session and running concurrent actions on it."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pyspark
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# Maven coordinates of the connectors. The Kafka connector must match the installed Spark version.
KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
POSTGRES_PACKAGE = "org.postgresql:postgresql:42.7.4"

_DEFAULT_SPARK_CONF = {
    # Results do not depend on the session time zone; UTC only keeps displayed timestamps consistent.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the main job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "odograph",
    master: str | None = None,
    packages: Sequence[str] = (),
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``config`` overrides the library's defaults."""
    settings = dict(_DEFAULT_SPARK_CONF)
    if master:
        settings["spark.master"] = master
    if packages:
        settings["spark.jars.packages"] = ",".join(packages)
    settings.update(config or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def stop(session_or_query: SparkSession | StreamingQuery) -> None:
    """Stop a session or query, tolerating a JVM already terminated by a process group signal."""
    with suppress(ConnectionError, Py4JError):
        session_or_query.stop()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, raising the first error after all have finished.

    Their jobs inherit the caller's job group, so stopping a streaming query cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
