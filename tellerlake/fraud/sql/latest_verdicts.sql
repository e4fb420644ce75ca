SELECT txn_id, is_fraud
FROM fraud_label
QUALIFY 1 = row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, is_fraud DESC)
