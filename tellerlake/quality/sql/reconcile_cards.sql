-- uses: card_versions
SELECT
    card_id,
    CASE
        WHEN s.card_id IS NULL THEN 'batch_only'
        WHEN b.card_id IS NULL THEN if(s.is_deleted = 0, 'stream_only', NULL)
        WHEN (b.card_number, b.account_id, b.status, b.is_deleted::INT)
            IS DISTINCT FROM (s.card_number, s.account_id, s.status, s.is_deleted) THEN 'differs'
    END AS problem,
    b.status AS batch_status,
    s.status AS stream_status
FROM bank_card b
FULL JOIN (FROM card_versions WHERE is_current = 1) s USING (card_id)
WHERE problem IS NOT NULL
