SELECT
    account_id, account_number, customer_id, currency_code, daily_transfer_limit,
    city AS customer_city
FROM bank_account account
JOIN bank_customer holder USING (customer_id)
WHERE status = 'active' AND NOT account.is_deleted AND NOT holder.is_deleted
