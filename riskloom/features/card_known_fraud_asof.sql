-- The status, at each test transaction's time, of the other transactions of its card.
WITH payments AS (
    SELECT 'train' AS split, TransactionID, card1 FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, card1 FROM test_transaction
), decisive AS (
    SELECT TransactionID, report_id, reported_at,
        (lower(trim(verdict, ' ')) = 'fraud')::INT AS label
    FROM fraud_reports
    WHERE lower(trim(verdict, ' ')) IN ('fraud', 'cleared')
), statuses AS (
    SELECT t.TransactionID, first(label ORDER BY reported_at DESC, report_id DESC) AS label
    FROM test_transaction t
    LEFT JOIN (FROM payments JOIN decisive USING (TransactionID)) o
        ON o.card1 = t.card1 AND o.TransactionID <> t.TransactionID
        AND epoch_us(reported_at) < (1704067200 + TransactionDT) * 1000000
    GROUP BY t.TransactionID, o.TransactionID
)
SELECT TransactionID,
    count(*) FILTER (label = 1) AS known_frauds,
    count(*) FILTER (label = 0) AS known_cleared
FROM statuses
GROUP BY TransactionID
