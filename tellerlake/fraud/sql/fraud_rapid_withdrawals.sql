-- uses: rapid_withdrawal_hits
SELECT
    card_id, card_number, txn_dt AS fraud_dt, cut_ts AS fraud_ts, txn_id AS fraud_txn_id,
    terminal_id, 'rapid_withdrawals' AS fraud_type
FROM rapid_withdrawal_hits
QUALIFY 1 = row_number() OVER (PARTITION BY card_id ORDER BY cut_ts, txn_id)
