-- uses: document_words
WITH phrases (label, phrase) AS (
    VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
),
places AS (
    SELECT
        doc_id,
        label,
        unnest([i FOR i IN range(len(plain)) IF plain[i + 1:i + len(phrase)] = phrase]) AS start
    FROM document_words, phrases
)
SELECT
    doc_id,
    len(plain) AS n_words,
    count(start) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
