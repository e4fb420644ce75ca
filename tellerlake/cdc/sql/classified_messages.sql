-- Every distinct message with the members of its envelope and the reason, if any, to drop it.
WITH parsed AS (
    SELECT DISTINCT
        topic, kafka_partition, kafka_offset, msg_value, broker_ts,
        CASE
            WHEN ends_with(topic, '.transaction') THEN 'transaction'
            WHEN ends_with(topic, '.card') THEN 'card'
        END AS kind,
        CASE WHEN json_valid(msg_value) THEN msg_value END AS document
    FROM cdc_message
),
unwrapped AS (
    SELECT
        *,
        CASE
            WHEN json_exists(document, '$.payload') THEN json_extract(document, '$.payload')
            ELSE json(document)
        END AS envelope,
        CASE kind WHEN 'card' THEN '$.card_id' ELSE '$.txn_id' END AS id_path
    FROM parsed
),
opened AS (
    SELECT
        *,
        json_extract_string(envelope, '$.op') AS op,
        json_extract(envelope, '$.before') AS image_before,
        json_extract(envelope, '$.after') AS image_after,
        coalesce(
            try_cast(regexp_extract(json_extract(image_after, id_path), '^-?\d+$') AS BIGINT),
            try_cast(regexp_extract(json_extract(image_before, id_path), '^-?\d+$') AS BIGINT)
        ) AS entity_id,
        try_cast(regexp_extract(envelope ->> '$.ts_ms', '^-?\d+$') AS BIGINT) AS ts_ms
    FROM unwrapped
)
SELECT
    *,
    CASE
        WHEN kind IS NULL THEN 'other_topic'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
        WHEN op IS NULL THEN 'no_op'
        WHEN NOT (op IN ('r', 'c') OR kind = 'card' AND op IN ('u', 'd')) THEN 'op_not_allowed'
        WHEN entity_id IS NULL THEN 'no_key'
    END AS reason
FROM opened
