SELECT DISTINCT
    polled_at, connector,
    (
        http_status = 200
        AND (if(json_valid(body), body, NULL) ->> '$.connector.state') = 'RUNNING'
    ) IS TRUE AS is_running
FROM connector_probe
