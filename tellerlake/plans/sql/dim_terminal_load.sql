SELECT
    terminal_id, terminal_code, city, country,
    latitude::DOUBLE AS latitude,
    longitude::DOUBLE AS longitude,
    is_working::INT AS is_working,
    is_deleted::INT AS is_deleted
FROM bank_terminal
