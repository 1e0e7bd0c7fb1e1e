-- All rows of the latest run that meets the output contract.
WITH passing AS (
    SELECT run_id
    FROM past_predictions
    GROUP BY run_id
    HAVING bool_and(TransactionID IS NOT NULL AND (fraud_probability BETWEEN 0 AND 1) IS TRUE)
)
SELECT TransactionID, fraud_probability
FROM past_predictions
WHERE run_id = (SELECT max(run_id) FROM passing)
