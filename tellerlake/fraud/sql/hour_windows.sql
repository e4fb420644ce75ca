-- Each successful withdrawal of a known card, paired with those of the hour that it starts.
-- uses: known_withdrawals
SELECT
    anchor.card_id, anchor.card_number, anchor.txn_dt, anchor.cut_ts, anchor.txn_id,
    anchor.terminal_id,
    member.txn_id AS member_txn_id,
    member.terminal_id AS member_terminal_id,
    member.cut_second - anchor.cut_second AS seconds_later
FROM known_withdrawals anchor
JOIN known_withdrawals member
    ON member.card_id = anchor.card_id
    AND member.cut_second BETWEEN anchor.cut_second AND anchor.cut_second + 3600
    AND (member.cut_second > anchor.cut_second OR member.txn_id >= anchor.txn_id)
WHERE anchor.is_successful AND member.is_successful
