-- uses: timed_transactions
SELECT
    anchor.txn_id, anchor.card_id,
    count(*) AS window_cnt,
    count(DISTINCT member.terminal_id) AS terminal_cnt
FROM timed_transactions anchor
JOIN timed_transactions member
    ON member.card_id = anchor.card_id
    AND member.cut_second BETWEEN anchor.cut_second AND anchor.cut_second + 1200
    AND (member.cut_second > anchor.cut_second OR member.txn_id >= anchor.txn_id)
WHERE anchor.is_withdrawal AND anchor.is_successful
    AND member.is_withdrawal AND member.is_successful
GROUP BY ALL
