SELECT
    process_name, src_table, last_id, updated_at,
    last_id < max(last_id) OVER loads AS wound_back
FROM load_control
WINDOW loads AS (PARTITION BY process_name, src_table)
QUALIFY 1 = row_number() OVER (loads ORDER BY updated_at DESC, last_id DESC)
