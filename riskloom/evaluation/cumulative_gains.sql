-- The fraud within the top 1 to 100 percent of each model's cases.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud, TransactionAmt
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY score DESC, TransactionID) AS place,
        count(*) OVER (PARTITION BY model_id) AS n,
        avg(isFraud) OVER (PARTITION BY model_id) AS base_rate
    FROM cases
)
SELECT model_id, top_pct, count(*) AS reviewed, min(score) AS min_score,
    sum(isFraud)::BIGINT AS frauds_caught,
    sum(isFraud * if(isnan(TransactionAmt), 0, greatest(TransactionAmt, 0))) AS fraud_amount_caught,
    avg(isFraud) / nullif(base_rate, 0) AS lift
FROM (SELECT *, unnest(range(1, 101))::INT AS top_pct FROM ranked)
WHERE place <= (n * top_pct + 99) // 100
GROUP BY model_id, top_pct, base_rate
