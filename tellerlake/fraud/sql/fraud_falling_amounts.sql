-- uses: timed_transactions
WITH linked AS (
    SELECT
        *,
        row_number() OVER timeline AS place,
        upper(lag(status) OVER timeline) = 'DECLINED'
            AND terminal_id = lag(terminal_id) OVER timeline
            AND cut_second <= lag(cut_second) OVER timeline + 120
            AND amount < lag(amount) OVER timeline AS is_retry
    FROM timed_transactions
    WHERE is_withdrawal
    WINDOW timeline AS (PARTITION BY card_id ORDER BY cut_ts, txn_id)
),
chained AS (
    SELECT *, sum(if(is_retry, 0, 1)) OVER (PARTITION BY card_id ORDER BY place) AS chain_no
    FROM linked
)
SELECT
    arg_min(txn_id, place) AS first_txn_id,
    card_id,
    arg_min(terminal_id, place) AS terminal_id,
    min(cut_ts) AS started_at,
    count(*) AS attempt_cnt,
    arg_min(amount, place) AS first_amount,
    arg_max(amount, place) AS last_amount,
    arg_max(is_successful, place) AS succeeded
FROM chained
GROUP BY card_id, chain_no
HAVING count(*) >= 3
