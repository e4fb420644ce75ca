-- uses: partition_lags
WITH polls AS (
    SELECT polled_at, sum(behind)::BIGINT AS total FROM partition_lags GROUP BY polled_at
),
alarms AS (
    SELECT
        *,
        (SELECT min(polled_at) FROM polls WHERE total <= 5000 AND polled_at > alarm.polled_at)
            AS recovered_at
    FROM polls alarm
    WHERE total > 5000
)
SELECT
    min(polled_at) AS started_at,
    max(polled_at) AS ended_at,
    count(*) AS poll_cnt,
    max(total) AS peak_lag,
    recovered_at
FROM alarms
GROUP BY recovered_at
