-- uses: rapid_withdrawal_hits
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY cut_ts, txn_id) AS place
    FROM known_withdrawals
    WHERE is_successful
),
spans AS (
    SELECT
        numbered.card_id,
        place AS first_place,
        place + window_cnt - 1 AS last_place,
        max(place + window_cnt - 1) OVER (
            PARTITION BY numbered.card_id
            ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_up_to
    FROM numbered
    JOIN rapid_withdrawal_hits USING (txn_id)
),
members AS (
    SELECT DISTINCT
        card_id,
        sum(if(first_place <= covered_up_to, 0, 1))
            OVER (PARTITION BY card_id ORDER BY first_place) AS episode,
        unnest(generate_series(first_place, last_place)) AS place
    FROM spans
)
SELECT
    card_id,
    arg_min(txn_id, place) AS first_txn_id,
    min(cut_ts) AS started_at,
    max(cut_ts) AS ended_at,
    count(*) AS txn_cnt,
    count(DISTINCT terminal_id) AS terminal_cnt
FROM members
JOIN numbered USING (card_id, place)
GROUP BY card_id, episode
