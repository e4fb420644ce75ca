-- uses: cdc_transactions_typed
SELECT *, if(txn_id IN (SELECT txn_id FROM cdc_transactions_typed), 'both', 'batch') AS origin
FROM bank_transaction
UNION ALL
SELECT *, 'stream' FROM cdc_transactions_typed ANTI JOIN bank_transaction USING (txn_id)
