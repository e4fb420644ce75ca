-- uses: card_versions
WITH recovered AS (
    FROM card_versions
    WHERE card_number IS NOT NULL AND account_id IS NOT NULL
    QUALIFY version_no = max(version_no) OVER (PARTITION BY card_id)
)
SELECT
    t.txn_id, t.txn_ts,
    card.card_id, card.card_number,
    account.account_id, account.account_number,
    holder.customer_id, holder.city AS customer_city,
    card.card_id IS NOT NULL AS repaired
FROM bank_transaction t
LEFT JOIN recovered card ON card.card_id = t.card_id
LEFT JOIN bank_account account ON account.account_id = card.account_id
LEFT JOIN bank_customer holder ON holder.customer_id = account.customer_id
WHERE t.card_id NOT IN (SELECT card_id FROM bank_card)
