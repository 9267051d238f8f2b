"""Maintenance jobs for the tracking table.

Both jobs write new table versions under the output directory and leave the input table
unchanged, so an interrupted run is safe to retry.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from odograph.functions import speeds
from odograph.functions.columns import all_not_null
from odograph.operators.messages import decode_events
from odograph.operators.prepare import clean, enrich, select_tracking_columns
from odograph.schema import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    EVENT_KEY_FIELDS,
    MESSAGE_ID_FIELDS,
    TRACKING_FIELDS,
)
from odograph.storage import materialize, write_version


class MergeResult(NamedTuple):
    table: DataFrame
    quarantined: DataFrame


def merge_messages(
    tracking_df: DataFrame, messages: DataFrame, output_dir: str
) -> MergeResult:
    """Upsert the valid events from ``messages`` into a copy of the tracking table.

    The merge key is the vehicle, delivery and timestamp string. The latest event by arrival order
    replaces all existing rows with its key. Events with a null key column are quarantined. The
    output is partitioned by ``action``: inserted, updated or kept.
    """
    key_cols = list(EVENT_KEY_FIELDS)
    has_key = all_not_null(*key_cols)
    value_cols = [name for name in EVENT_FIELDS if name not in key_cols]
    latest_df = (
        clean(decode_events(messages))
        .groupBy(*key_cols, when(~has_key, struct(*MESSAGE_ID_FIELDS)))
        .agg(F.max(struct(*ARRIVAL_ORDER, *value_cols)).alias("latest"))
        .select(*key_cols, "latest.*")
    )
    incoming_df = select_tracking_columns(
        enrich(materialize(latest_df, "incoming")), *ARRIVAL_ORDER
    )
    upserts = incoming_df.filter(has_key)

    existing_keys = (
        tracking_df.select(*key_cols).distinct().withColumn("action", lit("updated"))
    )
    action = coalesce("action", lit("inserted")).alias("action")
    upserted_df = upserts.join(existing_keys, key_cols, "left").select(
        *TRACKING_FIELDS, action
    )
    unchanged_df = tracking_df.join(upserts, key_cols, "left_anti").select(
        *TRACKING_FIELDS, lit("kept")
    )
    return MergeResult(
        quarantined=write_version(
            incoming_df.filter(~has_key), f"{output_dir}/quarantine"
        ),
        table=write_version(
            upserted_df.union(unchanged_df),
            f"{output_dir}/merged",
            partition_by="action",
        ),
    )


class RepairResult(NamedTuple):
    table: DataFrame
    audit: DataFrame


def repair_table(tracking_df: DataFrame, output_dir: str) -> RepairResult:
    """Write a cleaned, deduplicated copy of the tracking table with recomputed derived columns.

    The audit table contains the repaired rows plus ``copies``, the number of original rows each
    one replaces, and ``flag_corrected``, whether any of those had an incorrect delay flag.
    """
    deduplicated_df = (
        clean(tracking_df)
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            bool_or(~speeds.is_delayed().eqNullSafe(col("delay_flag"))).alias(
                "flag_corrected"
            ),
        )
    )
    repaired_df = select_tracking_columns(
        enrich(deduplicated_df), "copies", "flag_corrected"
    )
    audit_df = write_version(repaired_df, f"{output_dir}/repair_audit")
    return RepairResult(
        write_version(audit_df.select(*TRACKING_FIELDS), f"{output_dir}/repaired"),
        audit_df,
    )
