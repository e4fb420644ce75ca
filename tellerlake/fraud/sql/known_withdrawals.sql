-- Withdrawals of known cards, with unknown terminals as null.
-- uses: timed_transactions
SELECT t.* REPLACE (terminal.terminal_id AS terminal_id), card.card_number
FROM timed_transactions t
JOIN bank_card card ON card.card_id = t.card_id
LEFT JOIN bank_terminal terminal ON terminal.terminal_id = t.terminal_id
WHERE is_withdrawal
