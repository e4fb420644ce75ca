-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(spaced_lower[i + 1:i + 3], ' ')
            FOR i IN range(greatest(len(spaced_lower) - 2, 1))
        ]) AS shingle
    FROM document_words
    WHERE len(spaced_lower) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM document_words LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
