"""Streaming job that refreshes every dashboard panel from the enriched feed's latest events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from odograph.analytics.dashboard import (
    BUFFER_SIZE,
    PANELS,
    build_event_buffer,
    get_latest_arrivals,
)
from odograph.operators.sections import SECTION_COLUMN, Report
from odograph.sinks.reports import read_report, write_report
from odograph.sinks.tables import AppendTable, batch_folder, list_committed_batches
from odograph.sources.tables import DASHBOARD_TOPIC
from odograph.streaming.job import StreamJob

_BUFFER_SCHEMA = """
    kafka_time timestamp, kafka_partition int, kafka_offset bigint, vehicle_id string,
    delivery_id string, driver_name string, latitude double, longitude double, speed double,
    status string, event_time timestamp, delay_flag boolean, eta_minutes double, data_type string
"""


class LiveDashboard(StreamJob):
    """Buffers the feed's latest events and writes all panels as a JSON report after each batch."""

    topic = DASHBOARD_TOPIC

    def __init__(
        self, spark: SparkSession, folder: str, buffer_size: int = BUFFER_SIZE
    ) -> None:
        super().__init__(spark, folder)
        self.buffer_size = buffer_size
        self.buffer = AppendTable(spark, f"{folder}/buffer", _BUFFER_SCHEMA)
        self.panels_folder = f"{folder}/panels"

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_buffer = self.buffer.read_batch(batch_id - 1)
        candidates = build_event_buffer(batch, self.buffer_size).unionByName(
            previous_buffer
        )
        self.buffer.append(get_latest_arrivals(candidates, self.buffer_size), batch_id)

        # The buffer is bounded, so coalesce it to one partition to avoid shuffles in the panels.
        events = self.buffer.read_batch(batch_id).coalesce(1)
        panels = Report.of(
            {name: build_panel(events) for name, build_panel in PANELS.items()}
        )
        write_report(panels, batch_folder(self.panels_folder, batch_id))

    def panel(self, name: str) -> DataFrame:
        """Return a panel's latest output, or its empty-feed result before the first refresh."""
        default_df = PANELS[name](self.buffer.read_batch(-1))
        batch_ids = list_committed_batches(self.spark, self.panels_folder)
        if not batch_ids:
            return default_df
        latest_path = batch_folder(self.panels_folder, batch_ids[-1])
        report_df = read_report(self.spark, latest_path, default_df.schema.toDDL())
        return report_df.filter(col(SECTION_COLUMN) == name).drop(SECTION_COLUMN)
