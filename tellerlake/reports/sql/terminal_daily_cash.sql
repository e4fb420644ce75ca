-- uses: timed_transactions
WITH daily AS (
    SELECT
        terminal_id, currency_code, txn_dt,
        count(*) AS txn_cnt,
        sum(if(is_withdrawal, amount, 0))::DECIMAL(28, 2) AS withdrawn_sum,
        sum(if(is_deposit, amount, 0))::DECIMAL(28, 2) AS deposited_sum
    FROM timed_transactions
    WHERE is_successful AND (is_withdrawal OR is_deposit) AND terminal_id IS NOT NULL
    GROUP BY terminal_id, currency_code, txn_dt
)
SELECT
    *,
    sum(deposited_sum - withdrawn_sum)
        OVER (PARTITION BY terminal_id, currency_code ORDER BY txn_dt) AS running_net
FROM daily
