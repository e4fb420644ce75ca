WITH RECURSIVE contacts AS (
    SELECT
        customer_id,
        unnest([
            'email ' || nullif(lower(trim(email, ' ')), ''),
            'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
        ]) AS contact
    FROM bank_customer
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM bank_customer
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN contacts ours ON ours.customer_id = other_id
    JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
