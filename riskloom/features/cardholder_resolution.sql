-- Each transaction with the holders of its card that agree with its region and opening day.
WITH payments AS (
    SELECT split, TransactionID, card1,
        CASE WHEN NOT isnan(addr1) THEN addr1 END AS region,
        CASE WHEN D1 > 0 AND NOT isnan(D1) THEN floor(TransactionDT / 86400) - D1 END AS opening_day
    FROM (
        SELECT 'train' AS split, TransactionID, TransactionDT, card1, addr1, D1
        FROM train_transaction
        UNION
        SELECT 'test', TransactionID, TransactionDT, card1, addr1, D1 FROM test_transaction
    )
), holders AS (
    SELECT card1, region, opening_day, min(TransactionID) AS holder_id,
        row_number() OVER () AS holder_no
    FROM payments
    WHERE card1 IS NOT NULL AND region IS NOT NULL AND opening_day IS NOT NULL
    GROUP BY card1, region, opening_day
), matched AS (
    SELECT split, TransactionID,
        bool_and(p.region IS NOT NULL AND p.opening_day IS NOT NULL) AS complete,
        count(holder_no) AS candidates,
        min(holder_no) AS holder_no,
        min(holder_id) AS holder_id
    FROM payments p
    LEFT JOIN holders h ON h.card1 = p.card1
        AND coalesce(h.region = p.region, true)
        AND coalesce(h.opening_day = p.opening_day, true)
    GROUP BY split, TransactionID
)
SELECT split, TransactionID,
    CASE
        WHEN candidates = 0 THEN 'unknown'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN complete THEN 'full'
        ELSE 'partial'
    END AS link,
    candidates,
    CASE WHEN candidates = 1 THEN holder_id END AS holder_id,
    CASE WHEN candidates = 1 THEN count(*) OVER holder END AS holder_transactions
FROM matched
WINDOW holder AS (PARTITION BY holder_no, candidates)
