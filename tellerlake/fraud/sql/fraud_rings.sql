-- uses: all_alerts
WITH RECURSIVE visits AS (
    SELECT DISTINCT t.card_id, t.terminal_id, t.txn_dt
    FROM timed_transactions t
    JOIN all_alerts alert ON alert.card_id = t.card_id AND alert.fraud_dt = t.txn_dt
),
reachable (card_id, other_id) AS (
    SELECT card_id, card_id FROM all_alerts
    UNION
    SELECT reachable.card_id, theirs.card_id
    FROM reachable
    JOIN visits ours ON ours.card_id = other_id
    JOIN visits theirs ON theirs.terminal_id = ours.terminal_id AND theirs.txn_dt = ours.txn_dt
)
SELECT card_id, min(other_id) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY card_id
