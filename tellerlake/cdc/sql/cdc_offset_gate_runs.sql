-- uses: change_events
WITH arrivals AS (
    SELECT *, (broker_ts AT TIME ZONE 'UTC')::DATE AS run_dt
    FROM change_events
    WHERE kind = 'transaction'
),
gated AS (
    SELECT
        *,
        max(kafka_offset) OVER (
            PARTITION BY topic, kafka_partition
            ORDER BY run_dt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS stored_offset
    FROM arrivals
)
SELECT
    run_dt, topic, kafka_partition,
    count(*) AS event_cnt,
    count(DISTINCT entity_id) AS txn_cnt,
    max(kafka_offset) AS last_offset
FROM gated
WHERE stored_offset IS NULL OR kafka_offset > stored_offset
GROUP BY ALL
