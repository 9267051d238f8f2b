"""Conversions between topic messages and typed events, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, to_json, when
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from odograph.functions.columns import prevent_inlining, alias_columns
from odograph.functions.payloads import (
    unwrap_json_value,
    lenient_number,
    parse_wrapped_json,
    nullify_nonstandard_infinity,
)
from odograph.functions.times import parse_event_time
from odograph.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    FEED_EVENT_SCHEMA,
    FEED_FIELDS,
    MEASUREMENT_FIELDS,
)

_FEED_NUMERIC_FIELDS = [
    field.name for field in FEED_EVENT_SCHEMA if field.dataType == DoubleType()
]
_FEED_SCHEMA_WITH_STRING_NUMBERS = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name in _FEED_NUMERIC_FIELDS
            else field
        )
        for field in FEED_EVENT_SCHEMA
    ]
)


def with_payload(messages: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Parse ``value`` into a ``payload`` column, which is null if the value is not a JSON object."""
    parsed = messages.withColumn(
        "payload", prevent_inlining(parse_wrapped_json("value", schema))
    )
    return parsed.withColumn("payload", unwrap_json_value("payload", schema))


def decode_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    objects_only: bool = False,
) -> DataFrame:
    """Parse each message's ``value`` and add the event fields as columns.

    A missing or malformed field becomes null without affecting the others; quoted numbers count
    as malformed. A message that is not a JSON object yields all nulls, or is dropped if
    ``objects_only`` is set.
    """
    decoded = with_payload(
        messages, StructType([EVENT_SCHEMA[name] for name in fields])
    )
    if objects_only:
        decoded = decoded.filter(col("payload").isNotNull())
    values = {name: col("payload")[name] for name in fields}
    for name in set(fields).intersection(MEASUREMENT_FIELDS):
        values[name] = nullify_nonstandard_infinity(values[name], name, "value")
    return decoded.select(*messages.columns, *alias_columns(values))


def decode_feed(messages: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Parse the dashboard feed into typed rows, one per message that is a JSON object.

    The feed has had several producers, so numbers may be quoted. Values that do not parse as the
    expected finite number, JSON boolean or timestamp become null. Speed-derived fields are not
    recomputed. Parsing costs more than any downstream step, so request only the ``fields`` needed.
    """

    def coerce_field(name: str) -> Column:
        field = col("payload")[name]
        if name == "timestamp":
            return parse_event_time(field).alias("event_time")
        return (lenient_number(field) if name in _FEED_NUMERIC_FIELDS else field).alias(
            name
        )

    schema = StructType([_FEED_SCHEMA_WITH_STRING_NUMBERS[name] for name in fields])
    parsed = with_payload(messages, schema).filter(col("payload").isNotNull())
    return parsed.select(*ARRIVAL_ORDER, *map(coerce_field, fields))


def encode_feed(enriched: DataFrame) -> DataFrame:
    """Serialise each enriched event as a dashboard message, keeping its arrival order columns.

    Null fields are omitted from the JSON.
    """
    payload = to_json(struct(*FEED_FIELDS), {"ignoreNullFields": "true"})
    return enriched.select(*ARRIVAL_ORDER, payload.cast("binary").alias("value"))


def check_required_fields(events: DataFrame) -> DataFrame:
    """Add ``bad_fields``, a comma-separated list of missing fields, and an ``accepted`` flag.

    Every field is required, and the timestamp must be parseable. Values are not otherwise
    validated: a negative speed or an unknown status passes.
    """
    values = {name: col(name) for name in EVENT_FIELDS}
    values["timestamp"] = parse_event_time("timestamp")
    missing = [when(value.isNull(), name) for name, value in values.items()]
    checked = events.withColumn("bad_fields", concat_ws(",", *missing))
    return checked.withColumn("accepted", col("bad_fields") == "")
