-- uses: all_alerts, confirmed_cards
WITH rules AS (
    SELECT unnest(['rapid_withdrawals', 'blocked_card_attempts', 'amount_probe', 'any']) AS name
)
SELECT
    name AS fraud_type,
    count(DISTINCT alert.card_id) AS flagged_cnt,
    count(DISTINCT confirmed.card_id) AS confirmed_cnt,
    confirmed_cnt / nullif(flagged_cnt, 0) AS precision_rate,
    confirmed_cnt / nullif((SELECT count(*) FROM confirmed_cards), 0) AS recall_rate
FROM rules
LEFT JOIN all_alerts alert ON name IN (alert.fraud_type, 'any')
LEFT JOIN confirmed_cards confirmed ON confirmed.card_id = alert.card_id
GROUP BY name
