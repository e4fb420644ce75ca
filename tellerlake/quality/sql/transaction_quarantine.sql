SELECT
    t.*,
    concat_ws(
        ',',
        if(card.card_id IS NULL, 'unknown_card', NULL),
        if(t.terminal_id IS NOT NULL AND terminal.terminal_id IS NULL, 'unknown_terminal', NULL),
        if(amount <= 0, 'bad_amount', NULL),
        if(regexp_full_match(currency_code, '[A-Z]{3}'), NULL, 'bad_currency')
    ) AS reasons
FROM bank_transaction t
LEFT JOIN bank_card card ON card.card_id = t.card_id
LEFT JOIN bank_terminal terminal ON terminal.terminal_id = t.terminal_id
WHERE reasons <> ''
