SELECT
    card_id,
    (row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC, txn_id DESC))::INT AS recency_no,
    * EXCLUDE (card_id)
FROM bank_transaction
QUALIFY recency_no <= 5
