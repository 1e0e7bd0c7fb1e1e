-- Payments and cents of the same card in the hour, day and week before each transaction.
WITH payments AS (
    SELECT DISTINCT TransactionID, card1, TransactionDT AS dt,
        round(if(isfinite(TransactionAmt), TransactionAmt, 0) * 100)::BIGINT AS cents
    FROM train_transaction
)
SELECT p.TransactionID,
    count(*) FILTER (e.dt >= p.dt - 3600) AS count_1h,
    count(*) FILTER (e.dt >= p.dt - 86400) AS count_24h,
    count(e.dt) AS count_7d,
    coalesce(sum(e.cents) FILTER (e.dt >= p.dt - 86400), 0)::BIGINT AS cents_24h
FROM payments p
LEFT JOIN payments e ON e.card1 = p.card1 AND e.dt >= p.dt - 604800 AND e.dt < p.dt
GROUP BY ALL
