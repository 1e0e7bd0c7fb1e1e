-- ROC AUC and alert rates of each model by product, card network and identity coverage.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud, ProductCD, card4
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), described AS (
    SELECT model_id, score, isFraud,
        coalesce(nullif(lower(trim(ProductCD, ' ')), ''), '(none)') AS product,
        coalesce(nullif(lower(trim(card4, ' ')), ''), '(none)') AS network,
        if(TransactionID IN (SELECT TransactionID FROM train_identity), 'yes', 'no') AS identity
    FROM cases
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, dimension, segment ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, dimension, segment, score) - 1) / 2 AS midrank
    FROM described UNPIVOT (segment FOR dimension IN (product, network, identity))
)
SELECT model_id, dimension, segment, count(*) AS cases, sum(isFraud)::BIGINT AS frauds,
    (sum(midrank * isFraud) - sum(isFraud) * (sum(isFraud) + 1) / 2)
        / nullif(sum(isFraud) * sum(1 - isFraud), 0) AS roc_auc,
    avg((score > 0.5)::INT) FILTER (isFraud = 1) AS recall,
    avg((score > 0.5)::INT) FILTER (isFraud = 0) AS false_alarm_rate
FROM ranked
GROUP BY ALL
