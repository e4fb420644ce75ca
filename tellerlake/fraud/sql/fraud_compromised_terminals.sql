-- uses: timed_transactions, latest_verdicts
WITH first_frauds AS (
    SELECT card_id, min(txn_dt) AS defrauded_on
    FROM timed_transactions
    JOIN latest_verdicts USING (txn_id)
    WHERE is_fraud = 1
    GROUP BY card_id
),
terminals AS (
    SELECT
        terminal_id,
        count(DISTINCT card_id) AS card_cnt,
        count(DISTINCT card_id) FILTER (defrauded_on - txn_dt BETWEEN 1 AND 30) AS victim_cnt
    FROM timed_transactions
    LEFT JOIN first_frauds USING (card_id)
    WHERE terminal_id IS NOT NULL
    GROUP BY terminal_id
)
SELECT
    *,
    card_cnt * sum(victim_cnt) OVER () / sum(card_cnt) OVER () AS expected_cnt,
    (victim_cnt - expected_cnt) / nullif(sqrt(expected_cnt * (1 - expected_cnt / card_cnt)), 0)
        AS z_score
FROM terminals
