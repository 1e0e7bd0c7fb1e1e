-- Each transaction's label: that of its last decisive report, or else the delivered one.
WITH payments AS (
    SELECT 'train' AS split, TransactionID, isFraud FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, NULL FROM test_transaction
), decisive AS (
    SELECT TransactionID, report_id, reported_at,
        (lower(trim(verdict, ' ')) = 'fraud')::INT AS label
    FROM fraud_reports
    WHERE lower(trim(verdict, ' ')) IN ('fraud', 'cleared')
)
SELECT split, TransactionID, coalesce(d.label, isFraud) AS label, report_id,
    (d.label <> isFraud) IS TRUE AS overturned
FROM payments
LEFT JOIN decisive d USING (TransactionID)
QUALIFY row_number() OVER (
    PARTITION BY split, TransactionID ORDER BY reported_at DESC, report_id DESC
) = 1
