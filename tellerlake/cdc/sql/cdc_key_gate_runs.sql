-- uses: change_events
WITH inserts AS (
    SELECT entity_id, (broker_ts AT TIME ZONE 'UTC')::DATE AS run_dt
    FROM change_events
    WHERE kind = 'transaction' AND op = 'c'
),
loaded AS (
    SELECT DISTINCT entity_id, run_dt AS loaded_on
    FROM inserts this
    WHERE entity_id > ALL (SELECT entity_id FROM inserts earlier WHERE earlier.run_dt < this.run_dt)
)
SELECT
    run_dt,
    count(*) AS event_cnt,
    count(DISTINCT entity_id) FILTER (loaded_on = run_dt) AS loaded_cnt,
    count(DISTINCT entity_id) FILTER (loaded_on IS NULL OR loaded_on > run_dt) AS lost_cnt,
    (SELECT max(entity_id) FROM loaded WHERE loaded_on <= run_dt) AS max_txn_id
FROM inserts
LEFT JOIN loaded USING (entity_id)
GROUP BY run_dt
