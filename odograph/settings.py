"""Sink configuration for the main streaming job, from settings such as environment variables.

- Metrics reports are written to ``REPORT_DIR``.
- The tracking table uses the folder ``TRACKING_DIR`` if set, otherwise PostgreSQL: ``DB_HOST``,
  ``DB_PORT``, ``DB_NAME``, ``DB_USER``, ``DB_PASSWORD`` and optionally ``DB_TABLE``.
- The dashboard feed uses the folder ``FEED_DIR`` if set, otherwise Kafka: ``KAFKA_SERVERS`` and
  optionally ``FEED_TOPIC``.
- Each ``KAFKA_CLIENT_<OPTION>`` is passed to every Kafka client. For example,
  ``KAFKA_CLIENT_SECURITY_PROTOCOL`` sets ``security.protocol``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from odograph.session import KAFKA_PACKAGE, POSTGRES_PACKAGE
from odograph.sinks.base import Sink
from odograph.sinks.console import ConsoleSink
from odograph.sinks.reports import ReportSink
from odograph.sinks.topics import FeedSink, FolderTopic, KafkaTopic, Topic
from odograph.sinks.tracking import FolderTrackingSink, JdbcTrackingSink
from odograph.sources.tables import DASHBOARD_TOPIC, TRACKING_TABLE

_DATABASE_SETTINGS = ("DB_HOST", "DB_PORT", "DB_NAME", "DB_USER", "DB_PASSWORD")
_KAFKA_CLIENT_PREFIX = "KAFKA_CLIENT_"


class MissingSettingsError(ValueError):
    def __init__(self, names: list[str]) -> None:
        super().__init__(f"missing required settings: {', '.join(names)}")
        self.names = names


def check_sink_settings(settings: Mapping[str, str]) -> None:
    """Validate sink settings, raising :class:`MissingSettingsError` with all missing names."""
    required = ["REPORT_DIR"]
    if not settings.get("TRACKING_DIR"):
        required += _DATABASE_SETTINGS
    if not settings.get("FEED_DIR"):
        required.append("KAFKA_SERVERS")
    if missing := [name for name in required if not settings.get(name)]:
        raise MissingSettingsError(missing)


def get_kafka_options(settings: Mapping[str, str]) -> dict[str, str]:
    """Convert Kafka client settings, such as credentials, to Spark connector options."""
    return {
        f"kafka.{name.removeprefix(_KAFKA_CLIENT_PREFIX).lower().replace('_', '.')}": value
        for name, value in settings.items()
        if name.startswith(_KAFKA_CLIENT_PREFIX)
    }


def get_sink_packages(settings: Mapping[str, str]) -> set[str]:
    """Return the connector packages required by the configured sinks."""
    folder_overrides = {POSTGRES_PACKAGE: "TRACKING_DIR", KAFKA_PACKAGE: "FEED_DIR"}
    return {
        package
        for package, setting in folder_overrides.items()
        if not settings.get(setting)
    }


def create_sinks(
    spark: SparkSession, settings: Mapping[str, str], job_dir: str
) -> list[Sink]:
    """Create the report, tracking, dashboard feed and console sinks for the job in ``job_dir``."""
    check_sink_settings(settings)
    return [
        ReportSink(spark, settings["REPORT_DIR"]),
        _create_tracking_sink(spark, settings),
        FeedSink(_create_feed_topic(spark, settings, job_dir)),
        ConsoleSink(),
    ]


def _create_tracking_sink(spark: SparkSession, settings: Mapping[str, str]) -> Sink:
    if folder := settings.get("TRACKING_DIR"):
        return FolderTrackingSink(spark, folder)
    url = "jdbc:postgresql://{DB_HOST}:{DB_PORT}/{DB_NAME}".format_map(settings)
    options = {
        "driver": "org.postgresql.Driver",
        "user": settings["DB_USER"],
        "password": settings["DB_PASSWORD"],
        "reWriteBatchedInserts": "true",
    }
    return JdbcTrackingSink(
        spark, url, settings.get("DB_TABLE") or TRACKING_TABLE, options
    )


def _create_feed_topic(
    spark: SparkSession, settings: Mapping[str, str], job_dir: str
) -> Topic:
    if folder := settings.get("FEED_DIR"):
        return FolderTopic(spark, folder)
    servers = settings["KAFKA_SERVERS"]
    topic = settings.get("FEED_TOPIC") or DASHBOARD_TOPIC
    return KafkaTopic(
        spark, servers, topic, f"{job_dir}/published", get_kafka_options(settings)
    )
