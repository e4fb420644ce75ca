-- uses: active_accounts, fraud_rapid_withdrawals, fraud_amount_probe
WITH requests AS (
    SELECT
        request_type AS changed_by,
        split_part(request_type, '_', 2) AS entity,
        CASE entity
            WHEN 'card' THEN card_id
            WHEN 'account' THEN account_id
            WHEN 'customer' THEN customer_id
            ELSE terminal_id
        END AS entity_id,
        requested_at
    FROM close_request
),
live_cards AS (
    SELECT card_id AS entity_id, account_id
    FROM bank_card
    WHERE status = 'active' AND NOT is_deleted
),
closed_accounts AS (
    FROM requests
    WHERE changed_by = 'close_account' AND entity_id IN (SELECT account_id FROM active_accounts)
),
valid AS (
    SELECT 1 AS stage, requests.* FROM requests JOIN live_cards USING (entity_id)
    WHERE changed_by = 'close_card' AND account_id IN (SELECT account_id FROM active_accounts)
    UNION ALL
    SELECT 2, * FROM closed_accounts
    UNION ALL
    SELECT 2, changed_by, 'card', live_cards.entity_id, requested_at
    FROM closed_accounts JOIN live_cards ON account_id = closed_accounts.entity_id
    UNION ALL
    SELECT 3, * FROM requests
    WHERE changed_by = 'close_customer' AND entity_id IN (
        SELECT customer_id FROM bank_customer WHERE NOT is_deleted
        EXCEPT
        SELECT customer_id
        FROM bank_account ANTI JOIN closed_accounts closed ON account_id = closed.entity_id
        WHERE status = 'active' AND NOT is_deleted
    )
    UNION ALL
    SELECT 4, * FROM requests
    WHERE changed_by = 'retire_terminal'
        AND entity_id IN (SELECT terminal_id FROM bank_terminal WHERE is_working AND NOT is_deleted)
    UNION ALL
    SELECT 5, * FROM requests SEMI JOIN live_cards USING (entity_id) WHERE changed_by = 'block_card'
    UNION ALL
    SELECT 6, 'fraud_alert', 'card', entity_id, TIMESTAMPTZ '2026-02-01 00:00:00+00' FROM live_cards
    WHERE entity_id IN (
        SELECT card_id FROM fraud_rapid_withdrawals UNION SELECT card_id FROM fraud_amount_probe
    )
),
changes AS (
    FROM valid
    QUALIFY 1 = row_number() OVER (PARTITION BY entity, entity_id ORDER BY stage, requested_at)
),
earlier AS (
    SELECT 'card' AS entity, card_id AS entity_id, * FROM bank_card
    UNION ALL BY NAME SELECT 'account' AS entity, account_id AS entity_id, * FROM bank_account
    UNION ALL BY NAME SELECT 'customer' AS entity, customer_id AS entity_id, * FROM bank_customer
    UNION ALL BY NAME SELECT 'terminal' AS entity, terminal_id AS entity_id, * FROM bank_terminal
)
SELECT
    entity, entity_id,
    CASE WHEN stage <= 2 THEN 'closed' WHEN stage >= 5 THEN 'blocked' ELSE status END AS status,
    if(stage <= 2, requested_at, closed_at) AS closed_at,
    coalesce(requested_at, updated_at) AS updated_at,
    if(stage <= 4, 1, is_deleted::INT) AS is_deleted,
    if(stage = 4, 0, is_working::INT) AS is_working,
    changed_by
FROM earlier LEFT JOIN changes USING (entity, entity_id)
