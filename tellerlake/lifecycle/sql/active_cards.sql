-- uses: active_accounts
SELECT card_id, card_number, account_id, customer_id, currency_code
FROM bank_card
JOIN active_accounts USING (account_id)
WHERE status = 'active' AND NOT is_deleted
