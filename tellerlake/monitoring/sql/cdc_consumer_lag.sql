-- uses: change_events
WITH polls (poll_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2026-01-25 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
),
partitions AS (
    SELECT
        poll_no, topic, kafka_partition,
        max(kafka_offset) + 1 AS end_offset,
        max(kafka_offset) FILTER (broker_ts < cutoff) + 1 AS committed_offset,
        greatest(end_offset - coalesce(committed_offset, 0), 0) AS partition_lag,
        count(DISTINCT kafka_offset) FILTER (broker_ts < cutoff AND op IS NOT NULL) AS landed_cnt
    FROM cdc_message
    LEFT JOIN change_events USING (topic, kafka_partition, kafka_offset, broker_ts),
        polls
    GROUP BY poll_no, topic, kafka_partition
)
SELECT
    *,
    (sum(partition_lag) OVER (PARTITION BY poll_no))::BIGINT AS total_lag,
    total_lag > 5000 AS alarm
FROM partitions
