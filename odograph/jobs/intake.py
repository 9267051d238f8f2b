"""Ingestion, validation and recovery jobs for the position topic."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lower,
    map_entries,
    posexplode,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from odograph.functions.columns import all_not_null, prevent_inlining, alias_columns
from odograph.functions.payloads import json_objects, lenient_number
from odograph.functions.times import respelled_time
from odograph.operators.messages import (
    check_required_fields,
    decode_events,
    with_payload,
)
from odograph.operators.prepare import is_usable
from odograph.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MEASUREMENT_FIELDS,
    MESSAGE_SCHEMA,
)
from odograph.sinks.topics import Topic
from odograph.storage import latest_version_path, write_version

# Response columns used as the Kafka offset, partition and timestamp of extracted messages.
RESPONSE_COLUMN_MAPPING = {
    "response_id": "kafka_offset",
    "item_index": "kafka_partition",
    "fetched_at": "kafka_time",
}

_VALIDATION_SCHEMA = (
    StructType()
    .add("bad_fields", "string")
    .add("value", "binary")
    .add("outcome", "string")
)
_VALIDATED_ROW_SCHEMA = StructType(
    [
        *(MESSAGE_SCHEMA[name] for name in ARRIVAL_ORDER),
        *EVENT_SCHEMA,
        *_VALIDATION_SCHEMA,
    ]
)


def extract_response_messages(responses: DataFrame) -> DataFrame:
    """Extract one message per event from logged position service responses.

    Responses are deduplicated, and failed requests and unparseable bodies are skipped.
    ``item_index`` is the event's index in a bulk response, or 0 for a single-event response.
    """
    successful_df = responses.filter(col("status_code") == 200).select(
        "response_id", "fetched_at", "body"
    )
    items = successful_df.distinct().select(
        "response_id",
        "fetched_at",
        posexplode(json_objects("body")).alias("item_index", "value"),
    )
    messages = items.filter(all_not_null("value")).withColumnsRenamed(
        RESPONSE_COLUMN_MAPPING
    )
    return messages.withColumn("value", col("value").cast("binary"))


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def validate_messages(messages: DataFrame, output_dir: str) -> ValidationResult:
    """Split messages into a table of complete, typed events and a quarantine table in one pass.

    Quarantined rows keep the raw payload, Kafka metadata and invalid field names so that they can
    be corrected and republished. Each run writes a new version of both tables.
    """
    validated_df = check_required_fields(decode_events(messages))
    is_accepted = col("accepted")
    output_df = validated_df.select(
        *ARRIVAL_ORDER,
        *EVENT_FIELDS,
        "bad_fields",
        when(~is_accepted, col("value")).alias("value"),
        when(is_accepted, "accepted").otherwise("quarantined").alias("outcome"),
    )
    write_version(output_df, f"{output_dir}/screened", partition_by="outcome")
    return read_validation_result(messages.sparkSession, output_dir)


def read_validation_result(spark: SparkSession, output_dir: str) -> ValidationResult:
    """Read the accepted and quarantined tables from the latest completed validation run."""
    version_path = latest_version_path(spark, f"{output_dir}/screened")
    if version_path is None:
        raise FileNotFoundError(f"nothing has been screened into {output_dir}")
    validated_df = spark.read.schema(_VALIDATED_ROW_SCHEMA).parquet(version_path)
    return ValidationResult(
        accepted=validated_df.filter("outcome = 'accepted'").select(
            *ARRIVAL_ORDER, *EVENT_FIELDS
        ),
        quarantined=validated_df.filter("outcome = 'quarantined'").select(
            *ARRIVAL_ORDER, "bad_fields", "value"
        ),
    )


def recover_messages(quarantined: DataFrame) -> DataFrame:
    """Recover quarantined messages that contain a complete but incorrectly formatted event.

    Normalizes key casing, quoted numbers and day-first or epoch timestamps, and unwraps
    single-event arrays. Messages with missing values are dropped rather than imputed. ``was_used``
    indicates whether the original passed cleaning and so already reached the sinks uncorrected.
    """
    metadata_cols = [*ARRIVAL_ORDER, "was_used"]
    objects = json_objects(col("value").cast("string"))
    flagged_df = decode_events(quarantined, MEASUREMENT_FIELDS).withColumn(
        "was_used", is_usable()
    )
    objects_df = flagged_df.select(*metadata_cols, objects.alias("objects"))
    unwrapped_df = objects_df.withColumn(
        "value", when(size("objects") == 1, get("objects", 0))
    )

    def normalize_field(name: str) -> Column:
        entries = F.filter(
            map_entries("payload"), lambda entry: lower(entry["key"]) == name
        )
        raw_value = when(size(entries) == 1, get(entries, 0)["value"])
        if name == "timestamp":
            return respelled_time(raw_value)
        return lenient_number(raw_value) if name in MEASUREMENT_FIELDS else raw_value

    parsed_df = with_payload(unwrapped_df, MapType(StringType(), StringType()))
    event = struct(
        *alias_columns({name: normalize_field(name) for name in EVENT_FIELDS})
    )
    events = parsed_df.withColumn("event", prevent_inlining(event)).select(
        *metadata_cols, "event.*"
    )
    value = to_json(struct(*EVENT_FIELDS)).cast("binary").alias("value")
    return (
        check_required_fields(events).filter("accepted").select(*metadata_cols, value)
    )


def republish(
    quarantined: DataFrame, topic: Topic, batch_id: int, output_dir: str
) -> DataFrame:
    """Publish the recovered events that the main stream dropped, and return the rest.

    The rest are corrections to events already stored, so republishing them would double-count
    them in the sinks. They remain in the ``was_used=true`` partition of the ``recovered`` table.
    """
    recovered_df = write_version(
        recover_messages(quarantined), f"{output_dir}/recovered", "was_used"
    )
    topic.publish(recovered_df.filter(~col("was_used")), batch_id)
    return recovered_df.filter("was_used").drop("was_used")
