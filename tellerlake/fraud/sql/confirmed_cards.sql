-- uses: latest_verdicts
SELECT DISTINCT card_id FROM bank_transaction JOIN latest_verdicts USING (txn_id) WHERE is_fraud = 1
