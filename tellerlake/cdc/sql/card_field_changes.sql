-- uses: card_versions
WITH attributes AS (
    SELECT
        card_id, version_no, valid_from,
        unnest(['card_number', 'account_id', 'status', 'is_deleted']) AS attribute_name,
        unnest([card_number, account_id::VARCHAR, status, is_deleted::VARCHAR]) AS content
    FROM card_versions
)
SELECT
    later.card_id, later.version_no, later.attribute_name,
    later.valid_from AS changed_at,
    earlier.content AS old_value,
    later.content AS new_value
FROM attributes later
JOIN attributes earlier
    ON earlier.card_id = later.card_id
    AND earlier.attribute_name = later.attribute_name
    AND earlier.version_no = later.version_no - 1
WHERE earlier.content IS DISTINCT FROM later.content
