-- uses: timed_transactions
WITH busy AS (
    SELECT terminal_id, txn_dt, count(*) AS txn_cnt
    FROM timed_transactions
    SEMI JOIN bank_terminal USING (terminal_id)
    GROUP BY ALL
),
calendar AS (
    SELECT
        terminal_id,
        unnest(generate_series(min(txn_dt), max(txn_dt), INTERVAL 1 DAY))::DATE AS txn_dt
    FROM busy
    GROUP BY terminal_id
)
SELECT
    terminal_id, txn_dt,
    coalesce(txn_cnt, 0) AS txn_cnt,
    (txn_dt - max(busy.txn_dt) OVER (PARTITION BY terminal_id ORDER BY txn_dt))::INT AS idle_days
FROM calendar
LEFT JOIN busy USING (terminal_id, txn_dt)
