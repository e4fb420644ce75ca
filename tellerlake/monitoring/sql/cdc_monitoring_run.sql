-- uses: connector_states, partition_lags
WITH lags AS (
    FROM partition_lags ANTI JOIN (FROM connector_states WHERE NOT is_running) USING (polled_at)
)
SELECT
    polled_at AS ts,
    'debezium_connector_running' AS metric,
    connector AS subject,
    is_running::DOUBLE AS value,
    json_object('connector', connector)::VARCHAR AS labels,
    NOT is_running AS alarm
FROM connector_states
UNION ALL
SELECT
    polled_at, 'kafka_partition_lag', topic || ':' || kafka_partition, behind,
    json_object('topic', topic, 'partition', kafka_partition)::VARCHAR, false
FROM lags
UNION ALL
SELECT
    polled_at, 'kafka_total_lag', 'warehouse', sum(behind),
    json_object('group', 'warehouse')::VARCHAR, sum(behind) > 5000
FROM lags
GROUP BY polled_at
