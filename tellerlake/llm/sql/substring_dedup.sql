-- uses: document_words
WITH words AS (
    SELECT doc_id, unnest(spaced) AS word, unnest(range(len(spaced))) AS place FROM document_words
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY sequence)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM later),
kept AS (FROM words ANTI JOIN removed USING (doc_id, place))
SELECT
    doc_id,
    len(spaced) AS n_words,
    n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
