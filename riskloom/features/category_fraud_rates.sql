-- Smoothed fraud rates of a payment's categories, over the days more than 30 before its own.
WITH payments AS (
    SELECT DISTINCT split, TransactionID, floor(TransactionDT / 86400) AS day, isFraud,
        '' AS overall, ProductCD, card4, card6, P_emaildomain, R_emaildomain
    FROM (
        SELECT 'train' AS split, * FROM train_transaction
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM test_transaction
    )
), cells AS (
    SELECT split, TransactionID, day, isFraud, name,
        coalesce(nullif(lower(trim(text, ' ')), ''), '(none)') AS value
    FROM payments
    UNPIVOT INCLUDE NULLS (
        text FOR name IN (overall, ProductCD, card4, card6, P_emaildomain, R_emaildomain)
    )
), daily AS (
    SELECT name, value, day, sum(isFraud) AS frauds, count(isFraud) AS labelled
    FROM cells
    GROUP BY ALL
), known AS (
    SELECT own.name, own.value, own.day,
        coalesce(sum(past.frauds), 0) AS frauds,
        coalesce(sum(past.labelled), 0) AS labelled
    FROM daily own
    LEFT JOIN daily past ON (past.name, past.value) = (own.name, own.value)
        AND past.day < own.day - 30
    GROUP BY ALL
), rates AS (
    SELECT split, TransactionID, name,
        max(frauds / greatest(labelled, 1)) FILTER (name = 'overall')
            OVER (PARTITION BY split, TransactionID) AS overall_rate,
        (frauds + 50 * overall_rate) / (labelled + 50) AS rate
    FROM cells
    JOIN known USING (name, value, day)
)
SELECT split, TransactionID, overall_rate,
    max(rate) FILTER (name = 'ProductCD') AS ProductCD_rate,
    max(rate) FILTER (name = 'card4') AS card4_rate,
    max(rate) FILTER (name = 'card6') AS card6_rate,
    max(rate) FILTER (name = 'P_emaildomain') AS P_emaildomain_rate,
    max(rate) FILTER (name = 'R_emaildomain') AS R_emaildomain_rate
FROM rates
GROUP BY ALL
