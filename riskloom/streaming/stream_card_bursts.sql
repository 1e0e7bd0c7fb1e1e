-- Runs of three or more payments on a card, each at most ten minutes after the one before.
WITH payments AS (
    SELECT DISTINCT TransactionID, card1, TransactionDT AS dt,
        if(isnan(TransactionAmt), NULL, TransactionAmt) AS amount
    FROM test_transaction
    WHERE card1 IS NOT NULL
), paused AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY card1 ORDER BY dt) AS pause FROM payments
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY card1 ORDER BY dt) AS burst
    FROM paused
)
SELECT card1, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS transactions,
    max(amount) AS max_amount
FROM numbered
GROUP BY card1, burst
HAVING transactions >= 3
