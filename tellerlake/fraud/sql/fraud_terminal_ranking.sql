-- uses: all_alerts
SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, terminal_id))::INT AS rank_no,
    terminal_id,
    count(*) AS alert_cnt,
    count(DISTINCT card_id) AS card_cnt
FROM all_alerts
JOIN bank_terminal USING (terminal_id)
GROUP BY city, terminal_id
QUALIFY rank_no <= 3
