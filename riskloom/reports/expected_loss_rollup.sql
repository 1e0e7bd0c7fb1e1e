-- Expected and actual fraud loss by month, product and card network, with subtotals.
WITH scores AS (
    SELECT TransactionID, fraud_probability AS score
    FROM past_predictions
    WHERE fraud_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY run_id DESC, score DESC) = 1
), payments AS (
    SELECT DISTINCT TransactionID, isFraud,
        strftime(TIMESTAMP '2024-01-01' + to_seconds(TransactionDT), '%Y-%m') AS paid_in,
        coalesce(nullif(lower(trim(ProductCD, ' ')), ''), '(none)') AS line,
        coalesce(nullif(lower(trim(card4, ' ')), ''), '(none)') AS brand,
        if(isfinite(TransactionAmt), TransactionAmt, 0) AS paid
    FROM train_transaction
)
SELECT coalesce(paid_in, '(all)') AS month,
    coalesce(line, '(all)') AS product,
    coalesce(brand, '(all)') AS network,
    count(*) AS transactions,
    count(*) FILTER (score > 0.5) AS alerts,
    coalesce(sum(paid), 0) AS amount,
    coalesce(sum(score * paid), 0) AS expected_loss,
    coalesce(sum(paid) FILTER (isFraud = 1), 0) AS fraud_loss
FROM payments
JOIN scores USING (TransactionID)
GROUP BY ROLLUP (paid_in, line, brand)
