WITH runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run_no
    FROM (SELECT DISTINCT extracted_at FROM account_extract)
),
sightings AS (
    SELECT
        account_id, customer_id, status, daily_transfer_limit, is_deleted, extracted_at, run_no,
        run_no - dense_rank() OVER (
            PARTITION BY account_id, customer_id, status, daily_transfer_limit, is_deleted
            ORDER BY run_no
        ) AS island
    FROM account_extract
    JOIN runs USING (extracted_at)
),
versions AS (
    SELECT
        * EXCLUDE (extracted_at, run_no),
        min(extracted_at) AS valid_from,
        max(run_no) AS last_run_no
    FROM sightings
    GROUP BY ALL
)
SELECT
    account_id, valid_from,
    coalesce(extracted_at, TIMESTAMPTZ '2999-12-31 00:00:00+00') AS valid_to,
    customer_id, status, daily_transfer_limit,
    is_deleted::INT AS is_deleted,
    (extracted_at IS NULL)::INT AS is_current
FROM versions
LEFT JOIN runs ON run_no = last_run_no + 1
