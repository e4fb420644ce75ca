WITH all_rows (table_name, id, changed_at) AS (
    SELECT 'bank_customer', customer_id, updated_at FROM bank_customer
    UNION ALL SELECT 'bank_account', account_id, updated_at FROM bank_account
    UNION ALL SELECT 'bank_card', card_id, updated_at FROM bank_card
    UNION ALL SELECT 'bank_terminal', terminal_id, updated_at FROM bank_terminal
    UNION ALL SELECT 'bank_transaction', txn_id, txn_ts FROM bank_transaction
),
all_tables AS (
    SELECT 'bank_' || unnest(['customer', 'account', 'card', 'terminal', 'transaction']) AS name
)
SELECT
    name AS table_name,
    count(id) AS row_count,
    coalesce(max(id), 0) AS max_id,
    max(changed_at) AS max_ts
FROM all_tables
LEFT JOIN all_rows ON all_rows.table_name = name
GROUP BY name
