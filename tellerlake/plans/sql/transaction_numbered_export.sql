SELECT row_number() OVER (ORDER BY txn_id) AS row_no, * FROM bank_transaction
