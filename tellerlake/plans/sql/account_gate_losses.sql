-- uses: account_upsert_runs
WITH merged AS (
    SELECT * EXCLUDE (extracted_at) FROM account_upsert_runs
),
newest AS (
    SELECT DISTINCT * EXCLUDE (extracted_at) REPLACE (is_deleted::INT AS is_deleted)
    FROM account_extract
    WHERE extracted_at = (SELECT max(extracted_at) FROM account_extract)
)
SELECT
    account_id,
    CASE
        WHEN kept.account_id IS NULL THEN 'missing'
        WHEN fresh.account_id IS NULL THEN 'removed'
        ELSE 'stale'
    END AS problem,
    kept.updated_at AS stored_updated_at,
    fresh.updated_at AS source_updated_at
FROM (FROM merged EXCEPT FROM newest) kept
FULL JOIN (FROM newest EXCEPT FROM merged) fresh USING (account_id)
