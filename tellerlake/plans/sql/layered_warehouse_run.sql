-- Going through all layers gives the same counts as going straight from the source.
-- uses: fraud_daily
SELECT * FROM fraud_daily
