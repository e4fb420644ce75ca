-- uses: fraud_rapid_withdrawals, fraud_amount_probe
WITH decided AS (
    SELECT
        *,
        status = 'active' AND NOT is_deleted AND card_id IN (
            SELECT card_id FROM fraud_rapid_withdrawals UNION SELECT card_id FROM fraud_amount_probe
        ) AS changed
    FROM bank_card
)
SELECT
    card_id, account_id,
    if(changed, 'blocked', status) AS status,
    closed_at,
    if(changed, TIMESTAMPTZ '2026-02-01 00:00:00+00', updated_at) AS updated_at,
    is_deleted::INT AS is_deleted,
    changed
FROM decided
