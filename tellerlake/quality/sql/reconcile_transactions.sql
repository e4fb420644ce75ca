-- uses: cdc_transactions_typed
WITH compared AS (
    SELECT
        txn_id,
        CASE
            WHEN s.txn_id IS NULL THEN 'batch_only'
            WHEN b.txn_id IS NULL THEN 'stream_only'
            ELSE 'differs'
        END AS problem,
        concat_ws(
            ',',
            if(b.card_id IS DISTINCT FROM s.card_id, 'card_id', NULL),
            if(b.terminal_id IS DISTINCT FROM s.terminal_id, 'terminal_id', NULL),
            if(b.txn_ts IS DISTINCT FROM s.txn_ts, 'txn_ts', NULL),
            if(b.amount IS DISTINCT FROM s.amount, 'amount', NULL),
            if(b.currency_code IS DISTINCT FROM s.currency_code, 'currency_code', NULL),
            if(b.txn_type IS DISTINCT FROM s.txn_type, 'txn_type', NULL),
            if(b.status IS DISTINCT FROM s.status, 'status', NULL)
        ) AS unequal
    FROM bank_transaction b
    FULL JOIN cdc_transactions_typed s USING (txn_id)
)
SELECT txn_id, problem, if(problem = 'differs', unequal, NULL) AS differing
FROM compared
WHERE (problem <> 'differs' OR unequal <> '')
    AND txn_id >= (SELECT min(txn_id) FROM cdc_transactions_typed)
    AND txn_id <= (SELECT max(txn_id) FROM bank_transaction)
