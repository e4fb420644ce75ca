-- uses: transaction_watermark
SELECT *, max(txn_id) OVER () AS new_watermark
FROM bank_transaction
WHERE txn_id > (SELECT last_id FROM transaction_watermark)
