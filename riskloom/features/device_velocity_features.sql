-- Payments and distinct cards on each transaction's newest device in the day before it.
WITH visits AS (
    SELECT TransactionID, card1, TransactionDT AS dt, DeviceKey
    FROM train_transaction
    JOIN train_identity USING (TransactionID)
    QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY captured_at DESC) = 1
)
SELECT own.TransactionID, own.DeviceKey,
    count(earlier.dt) AS recent_payments,
    count(DISTINCT earlier.card1) AS recent_cards
FROM visits own
LEFT JOIN visits earlier ON earlier.DeviceKey = own.DeviceKey
    AND earlier.dt BETWEEN own.dt - 86400 AND own.dt - 1
WHERE own.DeviceKey IS NOT NULL
GROUP BY ALL
