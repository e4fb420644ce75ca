-- uses: cdc_transactions_typed, layered_warehouse_run
WITH sizes (models, row_count) AS (
    SELECT ['stg_customer', 'raw_customer', 'ods_dim_customer'], count(*) FROM bank_customer
    UNION ALL SELECT ['stg_account', 'raw_account', 'ods_dim_account'], count(*) FROM bank_account
    UNION ALL SELECT ['stg_card', 'raw_card', 'ods_dim_card'], count(*) FROM bank_card
    UNION ALL SELECT ['stg_terminal', 'raw_terminal', 'ods_dim_terminal'], count(*)
        FROM bank_terminal
    UNION ALL SELECT ['stg_transaction', 'raw_transaction', 'ods_fact_atm_transaction'], count(*)
        FROM bank_transaction
    UNION ALL SELECT ['raw_transaction_cdc'], count(*) FROM cdc_transactions_typed
    UNION ALL SELECT ['ods_dim_card_scd2'], count(*) FROM card_versions
    UNION ALL SELECT ['cdm_fraud_rapid_withdrawals'], count(*) FROM fraud_rapid_withdrawals
    UNION ALL SELECT ['cdm_fraud_blocked_card_attempts'], count(*) FROM fraud_blocked_card_attempts
    UNION ALL SELECT ['cdm_fraud_amount_probe'], count(*) FROM fraud_amount_probe
    UNION ALL SELECT ['dm_fraud_daily'], count(*) FROM layered_warehouse_run
),
models AS (
    SELECT unnest(models) AS model, row_count FROM sizes
)
SELECT
    model,
    split_part(model, '_', 1) AS layer,
    CASE layer WHEN 'stg' THEN 'view' WHEN 'raw' THEN 'incremental' ELSE 'table' END AS kind,
    row_count
FROM models
