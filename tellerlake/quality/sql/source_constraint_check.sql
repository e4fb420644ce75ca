WITH verdicts (rule_name, is_broken) AS (
    SELECT 'account_customer', customer_id NOT IN (SELECT customer_id FROM bank_customer)
        FROM bank_account
    UNION ALL SELECT 'card_account', account_id NOT IN (SELECT account_id FROM bank_account)
        FROM bank_card
    UNION ALL SELECT 'txn_card', card_id NOT IN (SELECT card_id FROM bank_card)
        FROM bank_transaction
    UNION ALL SELECT 'txn_terminal', t.terminal_id IS NOT NULL AND known.terminal_id IS NULL
        FROM bank_transaction t LEFT JOIN bank_terminal known ON known.terminal_id = t.terminal_id
    UNION ALL SELECT 'account_number', count(*) OVER (PARTITION BY account_number) > 1
        FROM bank_account
    UNION ALL SELECT 'card_number', count(*) OVER (PARTITION BY card_number) > 1
        FROM bank_card
    UNION ALL SELECT 'terminal_code', count(*) OVER (PARTITION BY terminal_code) > 1
        FROM bank_terminal
    UNION ALL SELECT 'account_status', status NOT IN ('active', 'blocked', 'closed')
        FROM bank_account
    UNION ALL SELECT 'card_status', status NOT IN ('active', 'blocked', 'closed')
        FROM bank_card
    UNION ALL SELECT 'txn_type', txn_type NOT IN ('atm_withdrawal', 'atm_deposit')
        FROM bank_transaction
    UNION ALL SELECT 'txn_status', status NOT IN ('approved', 'declined', 'reversed')
        FROM bank_transaction
    UNION ALL SELECT 'txn_currency', NOT regexp_full_match(currency_code, '[A-Z]{3}')
        FROM bank_transaction
),
rules AS (
    SELECT unnest([
        'account_customer', 'card_account', 'txn_card', 'txn_terminal', 'account_number',
        'card_number', 'terminal_code', 'account_status', 'card_status', 'txn_type', 'txn_status',
        'txn_currency'
    ]) AS rule_name
)
SELECT rule_name, count(is_broken) AS checked, count(*) FILTER (is_broken) AS violations
FROM rules
LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
