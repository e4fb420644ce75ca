SELECT * EXCLUDE (created_at, updated_at) REPLACE (is_deleted::INT AS is_deleted) FROM bank_account
