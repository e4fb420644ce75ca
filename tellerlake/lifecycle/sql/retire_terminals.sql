WITH requests AS (
    SELECT terminal_id, min(requested_at) AS requested_at
    FROM close_request
    WHERE request_type = 'retire_terminal'
    GROUP BY terminal_id
),
decided AS (
    SELECT *, requested_at IS NOT NULL AND is_working AND NOT is_deleted AS changed
    FROM bank_terminal
    LEFT JOIN requests USING (terminal_id)
)
SELECT
    terminal_id, terminal_code,
    if(changed, requested_at, updated_at) AS updated_at,
    (is_working AND NOT changed)::INT AS is_working,
    (is_deleted OR changed)::INT AS is_deleted,
    changed
FROM decided
