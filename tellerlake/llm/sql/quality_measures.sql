-- uses: document_words
WITH words AS (
    SELECT doc_id, unnest(spaced) AS word, unnest(range(len(spaced))) AS place FROM document_words
),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS sequence
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place
    FROM windows
    WHERE len(sequence) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, sequence) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated),
lined AS (
    SELECT
        *,
        [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT
    doc_id,
    len(spaced) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered GROUP BY doc_id) USING (doc_id)
