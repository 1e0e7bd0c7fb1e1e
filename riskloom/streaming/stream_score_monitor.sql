-- Volume, violations and alerts per run in 30-minute windows that start every 10 minutes.
WITH placed AS (
    SELECT run_id, TransactionID,
        (floor(epoch(scored_at) / 600)::BIGINT - unnest([0, 1, 2])) * 600 AS window_start,
        CASE WHEN fraud_probability BETWEEN 0 AND 1 THEN fraud_probability END AS score
    FROM past_predictions
)
SELECT run_id, window_start, count(*) AS row_count,
    count(*) - count(TransactionID) AS null_ids,
    count(*) - count(score) AS invalid_probabilities,
    count(*) FILTER (score > 0.5) AS alerts,
    avg(score) AS mean_score
FROM placed
GROUP BY ALL
