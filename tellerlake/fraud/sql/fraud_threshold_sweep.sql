-- uses: hour_windows
WITH windows AS (
    SELECT win_sec, card_id, count(*) AS txn_cnt, count(DISTINCT member_terminal_id) AS terminal_cnt
    FROM (SELECT *, unnest([600, 1200, 3600]) AS win_sec FROM hour_windows)
    WHERE seconds_later <= win_sec
    GROUP BY win_sec, card_id, txn_id
),
grid AS (
    SELECT *, unnest([2, 3]) AS min_terminals
    FROM (SELECT *, unnest([3, 4, 5]) AS min_cnt FROM (SELECT unnest([600, 1200, 3600]) AS win_sec))
)
SELECT grid.*, count(DISTINCT card_id) AS card_cnt
FROM grid
LEFT JOIN windows
    ON windows.win_sec = grid.win_sec AND txn_cnt >= min_cnt AND terminal_cnt >= min_terminals
GROUP BY ALL
