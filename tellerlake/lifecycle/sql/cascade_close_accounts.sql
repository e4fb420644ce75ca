-- uses: active_accounts
WITH closings AS (
    SELECT account_id, min(requested_at) AS requested_at
    FROM close_request
    SEMI JOIN active_accounts USING (account_id)
    WHERE request_type = 'close_account'
    GROUP BY account_id
),
entities AS (
    SELECT 'account' AS entity, account_id AS entity_id, * FROM bank_account
    UNION ALL BY NAME
    SELECT 'card' AS entity, card_id AS entity_id, * FROM bank_card
),
decided AS (
    SELECT *, requested_at IS NOT NULL AND status = 'active' AND NOT is_deleted AS changed
    FROM entities
    LEFT JOIN closings USING (account_id)
)
SELECT
    entity, entity_id,
    if(changed, 'closed', status) AS status,
    if(changed, requested_at, closed_at) AS closed_at,
    if(changed, requested_at, updated_at) AS updated_at,
    (changed OR is_deleted)::INT AS is_deleted,
    changed
FROM decided
