-- uses: transaction_watermark, batch_warehouse_load
SELECT
    strftime(txn_ts AT TIME ZONE 'UTC', '%Y%m') AS ym,
    count(*) FILTER (txn_id <= (SELECT last_id FROM transaction_watermark)) AS rows_before,
    count(*) AS rows_after,
    rows_after > rows_before AS rewritten,
    count(*) FILTER (card_id IS NULL) AS no_card_cnt,
    count(*) FILTER (terminal_id IS NULL) AS no_terminal_cnt
FROM batch_warehouse_load
GROUP BY ym
