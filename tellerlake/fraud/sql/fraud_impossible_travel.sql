-- uses: timed_transactions
WITH located AS (
    SELECT *, radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM timed_transactions
    JOIN bank_terminal USING (terminal_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT
    txn_id,
    lag(txn_id) OVER timeline AS prev_txn_id,
    card_id,
    cut_second - lag(cut_second) OVER timeline AS gap_sec,
    2 * 6371 * asin(sqrt(
        pow(sin((north - lag(north) OVER timeline) / 2), 2)
        + cos(north) * cos(lag(north) OVER timeline)
            * pow(sin((east - lag(east) OVER timeline) / 2), 2)
    )) AS distance_km
FROM located
WINDOW timeline AS (PARTITION BY card_id ORDER BY cut_ts, txn_id)
QUALIFY distance_km >= 100 AND distance_km > gap_sec / 4
