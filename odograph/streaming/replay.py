"""Replay a captured topic through a streaming job for backfills or testing.

Rows in a capture are unordered. Most jobs are order-independent and stream the files in place. For
a job that needs arrival order, one partitioned write first splits the capture into *steps* of
arrival time. Each step then becomes one micro-batch, which is read in parallel.

In both cases, an interrupted replay resumes on restart.
"""

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis, width_bucket

from odograph import storage
from odograph.functions import times
from odograph.sources.captures import to_exact_glob, read_capture, stream_capture
from odograph.streaming.job import StreamJob, await_termination

# Approximate number of capture bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.odograph.replayBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


def replay(
    job: StreamJob, capture_path: str, staging_dir: str, step: Column | None = None
) -> None:
    """Replay all messages in ``capture_path`` through ``job``.

    ``step`` overrides size-based batching and must be non-decreasing in ``kafka_time``. Steps, if
    needed, are staged under ``staging_dir``. Later captures can then be replayed in order.
    """
    spark = job.spark
    if step is None and job.replay_step:
        step = times.time_bucket_index("kafka_time", job.replay_step)
    if step is None and not job.needs_arrival_order:
        await_termination(
            job.start(
                stream_capture(spark, capture_path, get_batch_bytes(spark)),
                availableNow=True,
            )
        )
        return

    steps_path = _resolve_steps_path(spark, capture_path, staging_dir)
    if storage.latest_version_path(spark, steps_path) is None:
        _write_steps(spark, capture_path, steps_path, step)
    version_path = storage.latest_version_path(spark, steps_path)
    step_ids = storage.list_partition_values(spark, version_path, "step")
    # An empty capture has no steps, but the job still starts once and opens its sinks.
    for path in [
        to_exact_glob(f"{version_path}/step={step_id}") for step_id in step_ids
    ] or [capture_path]:
        await_termination(job.start(stream_capture(spark, path), availableNow=True))


def get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def daily_steps() -> Column:
    """Bucket arrival times into one step per UTC day."""
    return times.time_bucket_index("kafka_time", times.DAY)


def even_steps(messages: DataFrame, num_steps: int) -> Column:
    """Bucket the range of arrival times into ``num_steps`` steps of equal duration."""
    arrival_ms = unix_millis("kafka_time")
    min_ms, max_ms = messages.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
    return width_bucket(arrival_ms, lit(min_ms or 0), lit((max_ms or 0) + 1), num_steps)


def _resolve_steps_path(
    spark: SparkSession, capture_path: str, staging_dir: str
) -> str:
    """Return a capture's staging path. Raise if its size has changed, to avoid double counting."""
    path_hash = hashlib.sha256(
        storage.qualify_path(spark, capture_path).encode()
    ).hexdigest()[:16]
    folder = f"{staging_dir}/{path_hash}"
    size = storage.size_in_bytes(spark, capture_path)
    if storage.list_partition_values(spark, folder, "bytes") not in ([], [size]):
        raise ValueError(
            f"{capture_path} has changed since its replay; put new messages elsewhere"
        )
    return f"{folder}/bytes={size}"


def _write_steps(
    spark: SparkSession, capture_path: str, steps_path: str, step: Column | None
) -> None:
    messages = read_capture(spark, capture_path)
    num_batches = math.ceil(
        storage.size_in_bytes(spark, capture_path) / get_batch_bytes(spark)
    )
    if step is None:
        # Peak traffic is about twice the mean, so use twice as many steps to fit the batch size.
        step = even_steps(messages, 2 * max(num_batches, 1))
    bucketed = messages.withColumn("step", step)
    if num_batches > 1:
        # Rebalance large captures so that each task does not write a small file for every step.
        bucketed = bucketed.hint("rebalance", "step")
    storage.write_version(bucketed, steps_path, partition_by="step")
