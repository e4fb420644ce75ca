-- Even half-steps score the cards, odd ones the terminals.
-- uses: confirmed_cards
WITH RECURSIVE pairs AS (
    SELECT DISTINCT card_id, terminal_id, (card_id IN (FROM confirmed_cards))::DOUBLE AS base
    FROM bank_transaction
    WHERE terminal_id IS NOT NULL
),
arrows (from_kind, from_id, to_kind, to_id, own_part, damping) AS (
    SELECT 'card', card_id, 'terminal', terminal_id, 0::DOUBLE, 1::DOUBLE FROM pairs
    UNION ALL SELECT 'terminal', terminal_id, 'card', card_id, 0.15 * base, 0.85 FROM pairs
),
scores (half_step, kind, entity_id, score) AS (
    SELECT DISTINCT 0, 'card', card_id, base FROM pairs
    UNION ALL
    SELECT half_step + 1, to_kind, to_id, own_part + damping * avg(score)
    FROM scores
    JOIN arrows ON from_kind = kind AND from_id = entity_id
    WHERE half_step < 20
    GROUP BY half_step, to_kind, to_id, own_part, damping
)
SELECT kind, entity_id, score FROM scores WHERE half_step >= 19
