-- uses: connector_states
SELECT
    down.connector,
    min(down.polled_at) AS started_at,
    max(down.polled_at) AS ended_at,
    count(*) AS poll_cnt,
    up.polled_at AS recovered_at
FROM (FROM connector_states WHERE NOT is_running) down
ASOF LEFT JOIN (FROM connector_states WHERE is_running) up
    ON up.connector = down.connector AND up.polled_at > down.polled_at
GROUP BY ALL
