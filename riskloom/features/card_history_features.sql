-- Each test transaction against all earlier transactions of its card.
WITH delivered AS (
    SELECT 'train' AS split, TransactionID, card1, TransactionDT, TransactionAmt, addr1
    FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, card1, TransactionDT, TransactionAmt, addr1 FROM test_transaction
), payments AS (
    SELECT DISTINCT split, TransactionID, card1, TransactionDT AS dt,
        if(isnan(addr1), NULL, addr1) AS region,
        CASE WHEN TransactionAmt > 0 AND isfinite(TransactionAmt) THEN TransactionAmt END AS spent
    FROM delivered
)
SELECT p.TransactionID,
    count(e.dt) AS prior_count,
    p.dt - max(e.dt) AS seconds_since_last,
    avg(e.spent) AS prior_mean_amount,
    max(e.spent) AS prior_max_amount,
    CASE WHEN p.region IS NOT NULL THEN count(*) FILTER (e.region = p.region) = 0 END AS new_region
FROM payments p
LEFT JOIN payments e ON e.card1 = p.card1 AND e.dt < p.dt
WHERE p.split = 'test'
GROUP BY p.TransactionID, p.dt, p.region
