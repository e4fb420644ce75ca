SELECT * REPLACE (is_deleted::INT AS is_deleted)
FROM account_extract this
WHERE updated_at > coalesce(
    (SELECT max(updated_at) FROM account_extract WHERE extracted_at < this.extracted_at),
    '-infinity'
)
QUALIFY 1 = row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC)
