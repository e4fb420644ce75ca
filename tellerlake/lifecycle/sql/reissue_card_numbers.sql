SELECT
    account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY card_id))::INT AS slot,
    row_number() OVER (ORDER BY account_id, card_id) AS serial_no,
    '98' || lpad(serial_no::VARCHAR, 14, '0') AS new_card_number
FROM bank_account account
JOIN bank_card card USING (account_id)
WHERE account.status = 'active' AND NOT account.is_deleted
    AND card.status = 'blocked' AND NOT card.is_deleted
