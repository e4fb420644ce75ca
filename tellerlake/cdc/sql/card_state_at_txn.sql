-- uses: timed_transactions, card_versions
SELECT
    t.txn_id, t.card_id, t.txn_ts, v.version_no,
    coalesce(v.status, 'UNKNOWN') AS card_status_at_txn,
    coalesce(v.is_deleted, 0) AS card_is_deleted
FROM timed_transactions t
LEFT JOIN card_versions v
    ON v.card_id = t.card_id AND v.valid_from <= t.cut_ts AND t.cut_ts < v.valid_to
