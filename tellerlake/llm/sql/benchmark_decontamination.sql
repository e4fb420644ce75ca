-- uses: document_words
WITH items AS (
    SELECT
        item_id::VARCHAR AS item,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM benchmark
),
wanted AS (
    SELECT
        item,
        unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS sequence
    FROM items
    WHERE len(words) > 0
),
words AS (
    SELECT doc_id, unnest(plain) AS word, unnest(range(len(plain))) AS place FROM document_words
),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS next_ten
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
offered AS (
    SELECT doc_id, place, next_ten[:size] AS sequence
    FROM windows, (SELECT DISTINCT len(sequence) AS size FROM wanted)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(sequence))) AS hit
    FROM offered JOIN wanted USING (sequence)
)
SELECT
    doc_id,
    len(plain) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
