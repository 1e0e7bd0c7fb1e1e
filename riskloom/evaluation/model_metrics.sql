-- Rank-sum ROC AUC, average precision, alert quality and log loss of each model.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS midrank,
        avg(isFraud) OVER (PARTITION BY model_id ORDER BY score DESC) AS precision_here
    FROM cases
)
SELECT model_id, count(*) AS cases, sum(isFraud)::BIGINT AS frauds,
    (sum(midrank * isFraud) - sum(isFraud) * (sum(isFraud) + 1) / 2)
        / nullif(sum(isFraud) * sum(1 - isFraud), 0) AS roc_auc,
    avg(precision_here) FILTER (isFraud = 1) AS pr_auc,
    avg((score > 0.5)::INT) FILTER (isFraud = 1) AS recall,
    avg(isFraud) FILTER (score > 0.5) AS precision,
    avg(-ln(greatest(if(isFraud = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked
GROUP BY model_id
