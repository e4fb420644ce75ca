-- uses: timed_transactions
SELECT
    terminal_id,
    date_trunc('hour', txn_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS txn_cnt,
    count(*) FILTER (NOT is_successful) AS failed_cnt,
    max(txn_ts) AS last_ts
FROM timed_transactions
WHERE terminal_id IS NOT NULL
GROUP BY terminal_id, hour_start
