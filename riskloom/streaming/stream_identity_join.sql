-- Each test transaction with its distinct captures within an hour, or once without any.
WITH payments AS (
    SELECT DISTINCT TransactionID, card1, (1704067200 + TransactionDT) * 1000000 AS paid
    FROM test_transaction
), captures AS (
    SELECT DISTINCT TransactionID, epoch_us(captured_at) AS captured, DeviceType, DeviceKey
    FROM test_identity
)
SELECT p.TransactionID, card1, captured - paid AS lag_micros, DeviceType, DeviceKey
FROM payments p
LEFT JOIN captures c ON c.TransactionID = p.TransactionID AND abs(captured - paid) <= 3600000000
