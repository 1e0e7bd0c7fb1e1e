-- Each transaction once, with its newest identity row and its number of distinct captures.
WITH payments AS (
    SELECT 'train' AS split, TransactionID, TransactionAmt, isFraud FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, TransactionAmt, NULL FROM test_transaction
), devices AS (
    SELECT 'train' AS split, * FROM train_identity
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_identity
)
SELECT split, TransactionID, isFraud,
    if(isfinite(TransactionAmt), TransactionAmt, 0) AS TransactionAmt,
    count(DISTINCT captured_at) OVER (PARTITION BY split, TransactionID) AS captures,
    if(isfinite(id_01), id_01, 0) AS id_01,
    DeviceType, DeviceKey
FROM payments
LEFT JOIN devices USING (split, TransactionID)
QUALIFY row_number() OVER (PARTITION BY split, TransactionID ORDER BY captured_at DESC) = 1
