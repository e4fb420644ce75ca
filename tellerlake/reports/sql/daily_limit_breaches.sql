-- uses: timed_transactions
WITH charged AS (
    SELECT
        account_id, txn_dt, txn_id, amount, daily_transfer_limit,
        sum(amount) OVER (PARTITION BY account_id, txn_dt ORDER BY txn_ts, txn_id) AS so_far
    FROM timed_transactions
    JOIN bank_card USING (card_id)
    JOIN bank_account USING (account_id, currency_code)
    WHERE is_withdrawal AND is_successful AND amount > 0
)
SELECT
    account_id, txn_dt,
    sum(amount)::DECIMAL(28, 2) AS withdrawn_sum,
    daily_transfer_limit,
    count(*) AS txn_cnt,
    arg_min(txn_id, so_far) FILTER (so_far > daily_transfer_limit) AS crossing_txn_id
FROM charged
GROUP BY account_id, txn_dt, daily_transfer_limit
HAVING withdrawn_sum > daily_transfer_limit
