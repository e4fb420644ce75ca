-- One row with the last id that the transaction load has taken.
-- uses: load_watermarks
SELECT coalesce(max(last_id), 0) AS last_id
FROM load_watermarks
WHERE process_name = 'transaction_load' AND src_table = 'bank.transaction'
