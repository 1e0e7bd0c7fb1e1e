-- Contract violations, repeated ids and the verdict of every run.
WITH marked AS (
    SELECT *, count(TransactionID) OVER (PARTITION BY run_id, TransactionID) > 1 AS repeated
    FROM past_predictions
)
SELECT run_id,
    count(scored_at) AS row_count,
    count(scored_at) - count(TransactionID) AS null_ids,
    count(scored_at) - count(*) FILTER (fraud_probability BETWEEN 0 AND 1) AS invalid_probabilities,
    count(DISTINCT TransactionID) FILTER (repeated) AS repeated_ids,
    CASE
        WHEN null_ids > 0 THEN 'null_id'
        WHEN invalid_probabilities > 0 THEN 'invalid_probability'
        ELSE 'pass'
    END AS verdict
FROM marked
FULL JOIN scoring_runs USING (run_id)
GROUP BY run_id
