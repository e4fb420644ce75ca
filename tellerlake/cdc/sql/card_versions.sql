-- The card history without its surrogate key, and with the time at which each event arrived.
-- uses: change_events
WITH images AS (
    SELECT *, if(op = 'd', payload_before, payload_after) AS image
    FROM change_events
    WHERE kind = 'card'
)
SELECT
    entity_id AS card_id,
    (row_number() OVER versions)::INT AS version_no,
    image ->> 'card_number' AS card_number,
    try_cast(image ->> 'account_id' AS BIGINT) AS account_id,
    image ->> 'status' AS status,
    try_cast(image ->> 'opened_at' AS TIMESTAMPTZ) AS opened_at,
    try_cast(image ->> 'closed_at' AS TIMESTAMPTZ) AS closed_at,
    if(op = 'd' OR (image ->> 'is_deleted') IN ('true', '1'), 1, 0) AS is_deleted,
    src_ts AS valid_from,
    coalesce(lead(src_ts) OVER versions, TIMESTAMPTZ '2999-12-31 00:00:00+00') AS valid_to,
    (lead(src_ts) OVER versions IS NULL)::INT AS is_current,
    broker_ts
FROM images
WINDOW versions AS (PARTITION BY entity_id ORDER BY src_ts, kafka_partition, kafka_offset, topic)
