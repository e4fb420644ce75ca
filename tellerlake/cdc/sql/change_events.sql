-- The messages that are kept, with their time and their images as text.
-- uses: classified_messages
WITH kept AS (
    SELECT
        *,
        if(json_type(image_before) = 'OBJECT', image_before::VARCHAR, '{}') AS text_before,
        if(json_type(image_after) = 'OBJECT', image_after::VARCHAR, '{}') AS text_after
    FROM classified_messages
    WHERE reason IS NULL
)
SELECT
    topic, kafka_partition, kafka_offset, kind, op, entity_id,
    if(kind = 'card', text_before, NULL) AS payload_before,
    if(kind = 'transaction' AND text_after = '{}', text_before, text_after) AS payload_after,
    coalesce(epoch_ms(ts_ms) AT TIME ZONE 'UTC', broker_ts) AS src_ts,
    broker_ts
FROM kept
