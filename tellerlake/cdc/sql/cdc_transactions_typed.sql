-- uses: change_events
SELECT
    entity_id AS txn_id,
    try_cast(payload_after ->> 'card_id' AS BIGINT) AS card_id,
    try_cast(payload_after ->> 'terminal_id' AS BIGINT) AS terminal_id,
    try_cast(payload_after ->> 'txn_ts' AS TIMESTAMPTZ) AS txn_ts,
    try_cast(payload_after ->> 'amount' AS DECIMAL(18, 2)) AS amount,
    payload_after ->> 'currency_code' AS currency_code,
    payload_after ->> 'txn_type' AS txn_type,
    payload_after ->> 'status' AS status
FROM change_events
WHERE kind = 'transaction'
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity_id
    ORDER BY src_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC
)
