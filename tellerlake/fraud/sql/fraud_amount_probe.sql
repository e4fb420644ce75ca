-- uses: known_withdrawals, forward_window_probe
SELECT
    card_id, card_number, txn_dt AS fraud_dt, cut_ts AS fraud_ts, txn_id AS fraud_txn_id,
    terminal_id, 'amount_probe' AS fraud_type
FROM known_withdrawals
JOIN forward_window_probe USING (txn_id, card_id)
WHERE small_cnt >= 3 AND has_big
QUALIFY 1 = row_number() OVER (PARTITION BY card_id ORDER BY cut_ts, txn_id)
