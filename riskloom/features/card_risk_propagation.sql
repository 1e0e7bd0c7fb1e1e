-- Each card's own fraud rate, blended ten times with the mean risk of the cards on its devices.
WITH RECURSIVE links AS (
    FROM (
        SELECT card1, DeviceKey FROM train_transaction JOIN train_identity USING (TransactionID)
        UNION
        SELECT card1, DeviceKey FROM test_transaction JOIN test_identity USING (TransactionID)
    )
    WHERE card1 IS NOT NULL AND DeviceKey IS NOT NULL
), cards AS (
    SELECT card1, coalesce(avg(isFraud), 0) AS own_rate
    FROM (
        SELECT TransactionID, card1, isFraud FROM train_transaction
        UNION
        SELECT TransactionID, card1, NULL FROM test_transaction
    )
    WHERE card1 IS NOT NULL
    GROUP BY card1
), steps AS (
    SELECT 0 AS step, card1, own_rate, own_rate AS risk, 0::BIGINT AS devices FROM cards
    UNION ALL
    SELECT step + 1, card1, own_rate, (own_rate + avg(exposure)) / 2, count(*)
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY DeviceKey) AS exposure
        FROM steps
        JOIN links USING (card1)
        WHERE step < 10
    )
    GROUP BY step, card1, own_rate
)
SELECT card1, devices, own_rate, risk
FROM steps
QUALIFY step = max(step) OVER (PARTITION BY card1)
