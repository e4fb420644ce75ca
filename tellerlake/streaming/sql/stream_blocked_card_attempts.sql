-- However the two streams are cut into batches, they end where the batch rule does.
-- uses: fraud_blocked_card_attempts
SELECT * FROM fraud_blocked_card_attempts
