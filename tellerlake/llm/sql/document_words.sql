SELECT
    doc_id,
    coalesce(text, '') AS body,
    translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS spaced,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS spaced_lower,
    regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS plain
FROM documents
