-- uses: active_cards
WITH applied AS (
    SELECT card_id, request_type, requested_at
    FROM close_request
    WHERE request_type = 'close_card' AND card_id IN (SELECT card_id FROM active_cards)
        OR request_type = 'block_card'
        AND card_id IN (SELECT card_id FROM bank_card WHERE status = 'active' AND NOT is_deleted)
    QUALIFY 1 = row_number() OVER (PARTITION BY card_id ORDER BY requested_at, request_id)
)
SELECT
    card_id, account_id,
    CASE request_type
        WHEN 'close_card' THEN 'closed'
        WHEN 'block_card' THEN 'blocked'
        ELSE status
    END AS status,
    if(request_type = 'close_card', requested_at, closed_at) AS closed_at,
    coalesce(requested_at, updated_at) AS updated_at,
    if(request_type = 'close_card', 1, is_deleted::INT) AS is_deleted,
    request_type IS NOT NULL AS changed
FROM bank_card
LEFT JOIN applied USING (card_id)
