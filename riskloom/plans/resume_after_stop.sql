-- The row counts that every table of a run must have when the run was resumed at gold.
WITH ids AS (
    SELECT 'train_transaction' AS origin, TransactionID FROM train_transaction
    UNION ALL SELECT 'train_identity', TransactionID FROM train_identity
    UNION ALL SELECT 'test_transaction', TransactionID FROM test_transaction
    UNION ALL SELECT 'test_identity', TransactionID FROM test_identity
    UNION ALL SELECT 'train_joined', TransactionID
        FROM train_transaction LEFT JOIN train_identity USING (TransactionID)
    UNION ALL SELECT 'test_joined', TransactionID
        FROM test_transaction LEFT JOIN test_identity USING (TransactionID)
), stored (layer, dataset, attempt, origin) AS (
    VALUES
        ('bronze', 'train_transaction', 1, 'train_transaction'),
        ('bronze', 'train_identity', 1, 'train_identity'),
        ('bronze', 'test_transaction', 1, 'test_transaction'),
        ('bronze', 'test_identity', 1, 'test_identity'),
        ('silver', 'train_joined', 1, 'train_joined'),
        ('silver', 'test_joined', 1, 'test_joined'),
        ('gold', 'train_features', 2, 'train_joined'),
        ('gold', 'test_features', 2, 'test_joined'),
        ('scoring', 'predictions', 2, 'test_joined'),
        ('final', 'scored_transactions', 2, 'test_joined')
)
SELECT layer, dataset, attempt,
    count(ids.origin) AS row_count,
    count(DISTINCT TransactionID) AS distinct_ids
FROM stored
LEFT JOIN ids ON ids.origin = stored.origin
GROUP BY ALL
