-- The largest valid probability of each transaction's latest run, and its first run.
SELECT TransactionID, fraud_probability, run_id,
    min(run_id) OVER (PARTITION BY TransactionID) AS first_run_id
FROM past_predictions
WHERE TransactionID IS NOT NULL AND fraud_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY TransactionID ORDER BY run_id DESC, fraud_probability DESC
) = 1
