-- Two models on their common cases; DeLong's placements come from every fraud and non-fraud pair.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), shared AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, TransactionID, isFraud,
        a.score AS score_a, b.score AS score_b
    FROM cases a
    JOIN cases b USING (TransactionID, isFraud)
    WHERE a.model_id < b.model_id
), placed AS (
    SELECT s.*,
        avg(0.5 + sign(s.score_a - o.score_a) * (s.isFraud - 0.5)) AS place_a,
        avg(0.5 + sign(s.score_b - o.score_b) * (s.isFraud - 0.5)) AS place_b
    FROM shared s
    LEFT JOIN shared o
        ON o.model_a = s.model_a AND o.model_b = s.model_b AND o.isFraud = 1 - s.isFraud
    GROUP BY ALL
)
SELECT model_a, model_b, count(*) AS shared,
    avg(place_a) FILTER (isFraud = 1) AS auc_a,
    avg(place_b) FILTER (isFraud = 1) AS auc_b,
    sqrt(
        var_samp(place_a - place_b) FILTER (isFraud = 1) / sum(isFraud)
        + var_samp(place_a - place_b) FILTER (isFraud = 0) / sum(1 - isFraud)
    ) AS diff_std_error,
    count(*) FILTER (isFraud = 1 AND score_a > 0.5 AND score_b <= 0.5) AS frauds_only_a,
    count(*) FILTER (isFraud = 1 AND score_b > 0.5 AND score_a <= 0.5) AS frauds_only_b,
    count(*) FILTER (isFraud = 0 AND score_a > 0.5 AND score_b <= 0.5) AS false_only_a,
    count(*) FILTER (isFraud = 0 AND score_b > 0.5 AND score_a <= 0.5) AS false_only_b
FROM placed
GROUP BY ALL
