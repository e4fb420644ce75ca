SELECT
    t.txn_id, t.txn_ts, t.amount::DOUBLE AS amount, t.currency_code,
    card.card_id, card.card_number,
    account.account_id, account.account_number,
    holder.customer_id, holder.city AS customer_city,
    terminal.terminal_id, terminal.city AS terminal_city,
    t.txn_type, t.status
FROM bank_transaction t
LEFT JOIN bank_card card ON card.card_id = t.card_id
LEFT JOIN bank_account account ON account.account_id = card.account_id
LEFT JOIN bank_customer holder ON holder.customer_id = account.customer_id
LEFT JOIN bank_terminal terminal ON terminal.terminal_id = t.terminal_id
