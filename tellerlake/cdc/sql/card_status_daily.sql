-- uses: card_versions
WITH dated AS (
    SELECT *, (valid_from AT TIME ZONE 'UTC')::DATE AS changed_on FROM card_versions
),
calendar AS (
    SELECT
        unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS state_dt
    FROM dated
),
states AS (
    SELECT state_dt, coalesce(upper(status), 'UNKNOWN') AS card_status, is_deleted
    FROM calendar
    JOIN dated ON changed_on <= state_dt
    QUALIFY version_no = max(version_no) OVER (PARTITION BY state_dt, card_id)
)
SELECT *, count(*) AS card_cnt FROM states GROUP BY ALL
