"""Schema definitions and constants for position events."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


# A position event. Speed is in km/h; timestamp is a string from the tracker's clock.
EVENT_SCHEMA = StructType(
    _build_fields(
        vehicle_id=StringType(),
        delivery_id=StringType(),
        driver_name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        speed=DoubleType(),
        status=StringType(),
        timestamp=StringType(),
    )
)
ARCHIVED_EVENT_SCHEMA = StructType(
    _build_fields(event_id=LongType()) + EVENT_SCHEMA.fields
)
TRACKING_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + _build_fields(delay_flag=BooleanType(), eta_minutes=DoubleType())
)
FEED_EVENT_SCHEMA = StructType(
    TRACKING_SCHEMA.fields + _build_fields(data_type=StringType())
)

# A Kafka message from a live or captured topic.
MESSAGE_SCHEMA = StructType(
    _build_fields(
        kafka_offset=LongType(),
        kafka_partition=IntegerType(),
        topic=StringType(),
        kafka_key=BinaryType(),
        value=BinaryType(),
        kafka_time=TimestampType(),
        kafka_time_type=IntegerType(),
    )
)

# A logged API response from the position service.
API_RESPONSE_SCHEMA = StructType(
    _build_fields(
        response_id=LongType(),
        fetched_at=TimestampType(),
        endpoint=StringType(),
        status_code=IntegerType(),
        body=StringType(),
    )
)

# A depot or a regular customer's address, with a circular geofence.
SITE_SCHEMA = StructType(
    _build_fields(
        site_id=LongType(),
        kind=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        radius_m=DoubleType(),
    )
)

EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
TRACKING_FIELDS = tuple(TRACKING_SCHEMA.names)
FEED_FIELDS = tuple(FEED_EVENT_SCHEMA.names)
MEASUREMENT_FIELDS = ("latitude", "longitude", "speed")

MESSAGE_ID_FIELDS = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_time", *MESSAGE_ID_FIELDS)
EVENT_ORDER = ("event_time", "event_id")
# Natural key for events without an event_id, such as those in the tracking table and topics.
EVENT_KEY_FIELDS = ("vehicle_id", "delivery_id", "timestamp")

# Expected tracker statuses. Other values also occur and are never normalised.
STATUSES = ("in_transit", "arriving", "delivered", "delayed")
IN_TRANSIT, ARRIVING, DELIVERED, DELAYED = STATUSES

# The data_type value that dashboard feed consumers use to identify position events.
GPS_UPDATE = "gps_update"
