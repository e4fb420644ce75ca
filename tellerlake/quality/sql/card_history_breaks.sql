-- uses: change_events
WITH images AS (
    SELECT
        *,
        [
            {
                card_number: image ->> 'card_number',
                account_id: try_cast(image ->> 'account_id' AS BIGINT),
                status: image ->> 'status',
                updated_at: try_cast(image ->> 'updated_at' AS TIMESTAMPTZ)
            }
            FOR image IN [payload_before, payload_after]
        ] AS pair
    FROM change_events
    WHERE kind = 'card'
),
compared AS (
    SELECT
        entity_id AS card_id,
        (row_number() OVER versions)::INT AS version_no,
        src_ts AS changed_at,
        op,
        pair[1] AS claimed,
        lag(if(op = 'd', pair[1], pair[2])) OVER versions AS actual,
        lag((op, pair)) OVER versions IS NOT DISTINCT FROM (op, pair) AS is_repeat
    FROM images
    WINDOW versions AS (
        PARTITION BY entity_id ORDER BY src_ts, kafka_partition, kafka_offset, topic
    )
)
SELECT
    card_id, version_no, changed_at,
    if(version_no = 1, 'no_predecessor', 'mismatch') AS problem,
    nullif(concat_ws(
        ',',
        if(claimed.card_number <> actual.card_number, 'card_number', NULL),
        if(claimed.account_id <> actual.account_id, 'account_id', NULL),
        if(claimed.status <> actual.status, 'status', NULL),
        if(claimed.updated_at <> actual.updated_at, 'updated_at', NULL)
    ), '') AS differing
FROM compared
WHERE op IN ('u', 'd') AND (version_no = 1 OR differing IS NOT NULL AND NOT is_repeat)
