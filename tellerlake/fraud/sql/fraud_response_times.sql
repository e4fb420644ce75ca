-- uses: all_alerts
WITH flagged AS (
    SELECT card_id, min(fraud_ts) AS flagged_at
    FROM all_alerts
    WHERE fraud_type <> 'blocked_card_attempts'
    GROUP BY card_id
),
states AS (
    SELECT
        *,
        coalesce(upper(status) IN ('BLOCKED', 'CLOSED') OR is_deleted = 1, false) AS is_inactive,
        lag(is_inactive, 1, false) OVER (PARTITION BY card_id ORDER BY version_no)
            AS inactive_before
    FROM card_versions
),
cases AS (
    SELECT
        *,
        (
            SELECT coalesce(arg_max(is_inactive, version_no), false)
            FROM states
            WHERE card_id = flagged.card_id AND valid_from < flagged_at
        ) AS was_inactive,
        (
            SELECT min(valid_from)
            FROM states
            WHERE card_id = flagged.card_id AND valid_from >= flagged_at
                AND is_inactive AND NOT inactive_before
        ) AS stopped_at
    FROM flagged
)
SELECT
    *,
    date_diff('second', flagged_at, stopped_at) AS response_sec,
    (
        SELECT count(*)
        FROM timed_transactions
        WHERE card_id = cases.card_id AND is_withdrawal AND is_successful
            AND txn_ts >= flagged_at AND txn_ts < coalesce(stopped_at, 'infinity')
    ) AS payout_cnt
FROM cases
