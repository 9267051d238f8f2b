-- Each message with its JSON object as doc; doc is null if the value is anything else.
SELECT kafka_time, kafka_partition, kafka_offset,
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (
    SELECT make_timestamp(epoch_us(kafka_time)) AS kafka_time, kafka_partition, kafka_offset,
        try(decode(value)) AS text
    FROM dashboard_stream
)
