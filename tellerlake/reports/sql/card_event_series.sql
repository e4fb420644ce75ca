-- uses: timed_transactions
SELECT
    card_id, txn_dt,
    count(*) AS txn_cnt,
    list(txn_id ORDER BY cut_ts, txn_id) AS txn_ids,
    list(cut_ts ORDER BY cut_ts, txn_id) AS times,
    list(terminal_id ORDER BY cut_ts, txn_id) AS terminal_ids,
    list(amount ORDER BY cut_ts, txn_id) AS amounts,
    list(upper(status) ORDER BY cut_ts, txn_id) AS statuses
FROM timed_transactions
WHERE is_withdrawal
GROUP BY card_id, txn_dt
