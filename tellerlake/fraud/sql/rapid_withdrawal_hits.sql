-- uses: hour_windows
SELECT card_id, card_number, txn_dt, cut_ts, txn_id, terminal_id, count(*) AS window_cnt
FROM hour_windows
WHERE seconds_later <= 1200
GROUP BY ALL
HAVING count(*) >= 4 AND count(DISTINCT member_terminal_id) >= 3
