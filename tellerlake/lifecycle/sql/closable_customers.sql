SELECT holder.customer_id, full_name, count(account_id) AS account_cnt
FROM bank_customer holder
LEFT JOIN bank_account account ON account.customer_id = holder.customer_id
WHERE NOT holder.is_deleted
GROUP BY ALL
HAVING count(*) FILTER (status = 'active' AND NOT account.is_deleted) = 0
