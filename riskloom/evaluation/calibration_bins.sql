-- Predicted against observed fraud in ten score bins per model.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), bins AS (
    SELECT model_id, least(floor(10 * score), 9)::INT AS bin_no,
        count(*) AS cases, sum(isFraud)::BIGINT AS frauds,
        avg(score) AS mean_score, avg(isFraud) AS fraud_rate, avg((score - isFraud) ** 2) AS brier
    FROM cases
    GROUP BY ALL
)
SELECT *, sum(cases * abs(mean_score - fraud_rate)) OVER model / sum(cases) OVER model AS model_ece
FROM bins
WINDOW model AS (PARTITION BY model_id)
