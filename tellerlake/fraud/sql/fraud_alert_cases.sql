-- uses: all_alerts, batch_warehouse_load
SELECT
    alert.card_id, fraud_type, fraud_ts, fraud_txn_id, t.amount, t.currency_code,
    account_id, customer_id, customer_city, alert.terminal_id, terminal_city,
    (count(*) OVER (PARTITION BY alert.card_id))::INT AS rule_cnt
FROM all_alerts alert
JOIN bank_transaction t ON t.txn_id = fraud_txn_id
JOIN batch_warehouse_load fact ON fact.txn_id = fraud_txn_id
