"""Readers that load the stored fleet tables with their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from odograph import schema

ARCHIVE = "gps_events"
POSITION_TOPIC = "gps_updates"
DASHBOARD_TOPIC = "dashboard_stream"
TRACKING_TABLE = "vehicle_tracking"
API_LOG = "api_responses"
SITES = "sites"

SCHEMAS = {
    ARCHIVE: schema.ARCHIVED_EVENT_SCHEMA,
    POSITION_TOPIC: schema.MESSAGE_SCHEMA,
    DASHBOARD_TOPIC: schema.MESSAGE_SCHEMA,
    TRACKING_TABLE: schema.TRACKING_SCHEMA,
    API_LOG: schema.API_RESPONSE_SCHEMA,
    SITES: schema.SITE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, dropping any extra partition columns."""
    table_schema = SCHEMAS[name]
    return (
        spark.read.schema(table_schema)
        .parquet(table_path(data_dir, name))
        .select(*table_schema.names)
    )
