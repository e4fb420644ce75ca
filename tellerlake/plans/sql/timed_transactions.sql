-- The transactions with their time in UTC terms and their words read as flags.
SELECT
    *,
    date_trunc('second', txn_ts) AS cut_ts,
    epoch(cut_ts)::BIGINT AS cut_second,
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_dt,
    strftime(txn_dt, '%Y%m') AS ym,
    upper(txn_type) IN ('CASH_OUT', 'ATM_WITHDRAWAL', 'CASH_WITHDRAWAL') AS is_withdrawal,
    upper(txn_type) = 'ATM_DEPOSIT' AS is_deposit,
    upper(status) IN ('SUCCESS', 'APPROVED') AS is_successful
FROM bank_transaction
