-- However the stream is cut into batches, it ends where the batch rule does.
-- uses: fraud_amount_probe
SELECT * FROM fraud_amount_probe
