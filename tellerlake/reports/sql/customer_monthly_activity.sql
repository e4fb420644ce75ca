-- uses: timed_transactions
SELECT
    customer_id, ym, t.currency_code,
    count(*) AS txn_cnt,
    count(*) FILTER (NOT is_successful) AS failed_cnt,
    sum(if(is_successful AND is_withdrawal, amount, 0))::DECIMAL(28, 2) AS withdrawn_sum,
    sum(if(is_successful AND is_deposit, amount, 0))::DECIMAL(28, 2) AS deposited_sum,
    count(DISTINCT card_id) AS card_cnt,
    count(*) FILTER (terminal.city <> holder.city) AS away_cnt
FROM timed_transactions t
JOIN bank_card USING (card_id)
JOIN bank_account USING (account_id)
JOIN bank_customer holder USING (customer_id)
LEFT JOIN bank_terminal terminal USING (terminal_id)
GROUP BY customer_id, ym, t.currency_code
