-- uses: closable_customers
WITH requests AS (
    SELECT customer_id, min(requested_at) AS requested_at
    FROM close_request
    WHERE request_type = 'close_customer'
    GROUP BY customer_id
),
decided AS (
    SELECT
        *,
        CASE
            WHEN requested_at IS NULL THEN 'not_requested'
            WHEN is_deleted THEN 'already_deleted'
            WHEN customer_id IN (SELECT customer_id FROM closable_customers) THEN 'closed'
            ELSE 'refused'
        END AS outcome
    FROM bank_customer
    LEFT JOIN requests USING (customer_id)
)
SELECT
    customer_id,
    if(outcome = 'closed', requested_at, updated_at) AS updated_at,
    (outcome = 'closed' OR is_deleted)::INT AS is_deleted,
    outcome
FROM decided
