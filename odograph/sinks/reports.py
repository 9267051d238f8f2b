"""Read and write JSON reports.

A report is a folder with one ``section=<name>`` partition per section, written by the executors as
JSON Lines. Each record contains all columns of its section, including nulls, and the report's
``last_updated`` timestamp.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from odograph import storage
from odograph.analytics.report import metrics_report
from odograph.functions.times import timestamp_literal
from odograph.operators.sections import SECTION_COLUMN, Report
from odograph.schema import ARRIVAL_ORDER
from odograph.sinks.base import Sink
from odograph.sinks.tables import BATCH_ID, batch_folder

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {"timestampFormat": f"{_TIME_FORMAT}XXX", "timeZone": "UTC"}


def write_report(report: Report, folder: str) -> None:
    """Write a report, overwriting any existing one. Empty sections are written as empty folders."""
    records_df, sections = report
    spark = records_df.sparkSession
    fields = [field for field in records_df.schema if field.name != SECTION_COLUMN]
    variant_df = records_df.selectExpr(
        SECTION_COLUMN, *(_variant_sql(field, report) for field in fields)
    )
    output_df = variant_df.withColumn(
        "last_updated", timestamp_literal(datetime.now(UTC))
    )
    writer = storage.folder_writer(output_df, "overwrite").options(**_JSON_OPTIONS)
    writer.partitionBy(SECTION_COLUMN).json(folder)
    existing_names = storage.list_child_names(spark, folder)
    for name in {f"{SECTION_COLUMN}={section}" for section in sections}.difference(
        existing_names
    ):
        storage.make_folder(spark, f"{folder}/{name}")


def _variant_sql(field: StructField, report: Report) -> str:
    """Build SQL to cast a column to VARIANT, as the writer omits SQL nulls but keeps JSON nulls."""
    value_sql = f"`{field.name}`"
    if field.dataType == TimestampType():
        utc_sql = f"timestampadd(MICROSECOND, unix_micros({value_sql}), TIMESTAMP_NTZ '1970-01-01')"
        value_sql = f"""date_format({utc_sql}, "{_TIME_FORMAT}'Z'")"""
    sections_sql = ", ".join(
        repr(name) for name, columns in report.columns.items() if field.name in columns
    )
    variant_sql = f"coalesce({value_sql}::variant, parse_json('null'))"
    return f"if({SECTION_COLUMN} IN ({sections_sql}), {variant_sql}, null) AS `{field.name}`"


def read_report(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    """Read the records under ``folder`` with the columns in ``schema_ddl`` plus ``section``."""
    return (
        spark.read.schema(f"{schema_ddl}, {SECTION_COLUMN} string")
        .options(**_JSON_OPTIONS)
        .json(folder)
    )


class ReportSink(Sink):
    """Writes a separate metrics report per batch, with the arrival time range in its summary."""

    name = "metrics_reports"
    rereads_batch = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def open(self) -> None:
        storage.make_folder(self.spark, self.folder)

    def write(self, events: DataFrame, batch_id: int) -> None:
        arrival_range = {
            "first_arrival": F.min("kafka_time"),
            "last_arrival": F.max("kafka_time"),
        }
        report = metrics_report(events, tie_break=ARRIVAL_ORDER, **arrival_range)
        write_report(report, batch_folder(self.folder, batch_id))

    def read(self, schema_ddl: str) -> DataFrame:
        """Read all reports with the columns in ``schema_ddl`` plus ``batch_id`` and ``section``."""
        return read_report(self.spark, self.folder, f"{schema_ddl}, {BATCH_ID} bigint")
