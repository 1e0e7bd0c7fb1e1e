-- Repeated, missing and orphaned keys of the identity join, and the size of its result.
WITH payments AS (
    SELECT 'train' AS split, TransactionID FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID FROM test_transaction
), devices AS (
    SELECT 'train' AS split, TransactionID, captured_at FROM train_identity
    UNION ALL
    SELECT 'test', TransactionID, captured_at FROM test_identity
), joined AS (
    SELECT split, TransactionID, count(*) AS fanout, count(DISTINCT captured_at) AS captures
    FROM payments
    LEFT JOIN devices USING (split, TransactionID)
    GROUP BY ALL
), orphans AS (
    FROM devices ANTI JOIN payments USING (split, TransactionID)
)
SELECT split,
    (SELECT count(*) FROM payments WHERE split = s.split) AS transaction_rows,
    count(TransactionID) AS transaction_ids,
    (SELECT count(*) FROM devices WHERE split = s.split) AS identity_rows,
    count(*) FILTER (captures > 0) AS matched_ids,
    count(*) FILTER (captures > 1) AS conflicting_ids,
    (SELECT count(*) - count(TransactionID) FROM orphans WHERE split = s.split) AS null_key_rows,
    (SELECT count(TransactionID) FROM orphans WHERE split = s.split) AS orphan_rows,
    coalesce(sum(fanout), 0)::BIGINT AS joined_rows,
    coalesce(max(fanout), 0) AS max_fanout
FROM (VALUES ('train'), ('test')) s (split)
LEFT JOIN joined USING (split)
GROUP BY split
