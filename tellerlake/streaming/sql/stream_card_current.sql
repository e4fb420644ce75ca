-- uses: card_versions
SELECT card_id, card_number, account_id, status, is_deleted, valid_from AS changed_at
FROM card_versions
WHERE is_current = 1
