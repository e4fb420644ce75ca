-- The card history with what the messages from 25 January 2026 on did to each version.
-- uses: card_versions
WITH earlier AS (
    SELECT
        card_id,
        version_no,
        row_number() OVER versions AS old_version_no,
        lead(valid_from) OVER versions AS old_end
    FROM card_versions
    WHERE broker_ts < TIMESTAMPTZ '2026-01-25 00:00:00+00'
    WINDOW versions AS (PARTITION BY card_id ORDER BY version_no)
)
SELECT
    card_versions.* EXCLUDE (broker_ts),
    CASE
        WHEN old_version_no IS NULL THEN 'inserted'
        WHEN old_version_no <> version_no THEN 'updated'
        WHEN old_end IS DISTINCT FROM if(is_current = 1, NULL, valid_to) THEN 'updated'
        ELSE 'kept'
    END AS merge_effect
FROM card_versions
LEFT JOIN earlier USING (card_id, version_no)
