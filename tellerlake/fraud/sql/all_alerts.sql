-- uses: fraud_rapid_withdrawals, fraud_blocked_card_attempts, fraud_amount_probe
SELECT * FROM fraud_rapid_withdrawals
UNION ALL SELECT * EXCLUDE (card_status_at_txn) FROM fraud_blocked_card_attempts
UNION ALL SELECT * FROM fraud_amount_probe
