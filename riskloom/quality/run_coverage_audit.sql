-- Each run against the transactions of the days that it had to score.
WITH due AS (
    SELECT DISTINCT run_id, TransactionID, posted_at >= started_at AS late
    FROM scoring_runs
    JOIN train_transaction ON floor(TransactionDT / 86400) BETWEEN from_day AND to_day
), delivered AS (
    SELECT run_id, TransactionID, bool_or(fraud_probability BETWEEN 0 AND 1) AS valid
    FROM past_predictions
    WHERE TransactionID IS NOT NULL
    GROUP BY ALL
)
SELECT run_id,
    count(late) AS expected,
    count(late) FILTER (valid) AS scored,
    count(*) FILTER (late AND valid IS NOT TRUE) AS missed_late,
    count(*) FILTER (NOT late AND valid IS NOT TRUE) AS missed_other,
    count(TransactionID) FILTER (late IS NULL) AS unexpected
FROM scoring_runs
LEFT JOIN (FROM due FULL JOIN delivered USING (run_id, TransactionID)) USING (run_id)
GROUP BY run_id
