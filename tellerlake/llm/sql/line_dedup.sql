WITH lines AS (
    SELECT
        doc_id,
        nullif(source, '') AS site,
        unnest(split(text, chr(10))) AS line,
        unnest(range(len(split(text, chr(10))))) AS line_no
    FROM documents
    WHERE text <> ''
),
trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
),
judged AS (
    SELECT *, core <> '' AND count(DISTINCT site) OVER (PARTITION BY core) >= 10 AS is_spread
    FROM trimmed
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(*) FILTER (is_spread) AS n_removed_lines,
    coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_spread), any_value(text[:0])
    ) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
