"""Console output for previewing a running stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from odograph.schema import FEED_FIELDS
from odograph.sinks.base import Sink
from odograph.storage import new_scratch_path

PREVIEW_ROWS = 10


def console_writer(
    stream_df: DataFrame, output_mode: str = "append"
) -> DataStreamWriter:
    """Return a stream writer that prints the first rows of each batch, untruncated."""
    checkpoint_dir = new_scratch_path(stream_df.sparkSession, "preview")
    writer = stream_df.writeStream.format("console").outputMode(output_mode)
    return writer.options(
        numRows=PREVIEW_ROWS, truncate=False, checkpointLocation=checkpoint_dir
    )


class ConsoleSink(Sink):
    """Prints the first few events of each batch, untruncated."""

    name = "console"

    def __init__(self, rows: int = PREVIEW_ROWS) -> None:
        self.rows = rows

    def write(self, events: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        events.select(*FEED_FIELDS).show(self.rows, truncate=False)
