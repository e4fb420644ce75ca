-- uses: timed_transactions
SELECT
    anchor.txn_id, anchor.card_id,
    count(*) FILTER (member.amount <= 10) AS small_cnt,
    count(*) FILTER (member.amount >= 5000 AND member.is_successful) > 0 AS has_big
FROM timed_transactions anchor
JOIN timed_transactions member
    ON member.card_id = anchor.card_id
    AND member.cut_second BETWEEN anchor.cut_second AND anchor.cut_second + 600
    AND (member.cut_second > anchor.cut_second OR member.txn_id >= anchor.txn_id)
WHERE anchor.is_withdrawal AND member.is_withdrawal
GROUP BY anchor.txn_id, anchor.card_id
