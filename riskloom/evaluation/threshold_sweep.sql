-- The confusion matrix of each model at every whole-percent threshold.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), judged AS (
    SELECT model_id, isFraud, threshold_pct, score > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM cases)
)
SELECT model_id, threshold_pct,
    count(*) FILTER (flagged AND isFraud = 1) AS tp,
    count(*) FILTER (flagged AND isFraud = 0) AS fp,
    count(*) FILTER (NOT flagged AND isFraud = 1) AS fn,
    count(*) FILTER (NOT flagged AND isFraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM judged
GROUP BY model_id, threshold_pct
