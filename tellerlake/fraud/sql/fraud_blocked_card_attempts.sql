-- uses: known_withdrawals, card_state_at_txn
WITH attempts AS (
    SELECT w.*, card_status_at_txn
    FROM known_withdrawals w
    JOIN card_state_at_txn USING (txn_id)
    WHERE NOT is_successful
        AND (upper(card_status_at_txn) IN ('BLOCKED', 'CLOSED') OR card_is_deleted = 1)
)
SELECT
    card_id, card_number, txn_dt AS fraud_dt, cut_ts AS fraud_ts, txn_id AS fraud_txn_id,
    terminal_id, card_status_at_txn, 'blocked_card_attempts' AS fraud_type
FROM attempts anchor
WHERE 3 <= (
    SELECT count(*)
    FROM attempts member
    WHERE member.card_id = anchor.card_id
        AND (member.cut_second, member.txn_id) >= (anchor.cut_second, anchor.txn_id)
        AND member.cut_second <= anchor.cut_second + 600
)
QUALIFY 1 = row_number() OVER (PARTITION BY card_id ORDER BY cut_ts, txn_id)
