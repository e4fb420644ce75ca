SELECT
    topic, kafka_partition,
    kafka_offset + 1 AS gap_start,
    lead(kafka_offset) OVER offsets - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_cnt
FROM cdc_message
WINDOW offsets AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_cnt > 0
