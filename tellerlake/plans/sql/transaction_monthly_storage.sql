-- uses: timed_transactions
SELECT
    ym,
    count(*) AS row_count,
    min(txn_id) AS min_txn_id,
    max(txn_id) AS max_txn_id,
    min(txn_ts) AS first_ts,
    max(txn_ts) AS last_ts,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM timed_transactions
GROUP BY ym
