-- Score statistics of each run and the Kolmogorov-Smirnov distance from its model's previous run.
WITH scores AS (
    SELECT run_id, model_id, fraud_probability AS score
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    WHERE fraud_probability BETWEEN 0 AND 1
), runs AS (
    SELECT run_id, model_id, count(*) AS scores, avg(score) AS mean_score,
        list_sort(list(score))[(99 * count(*) + 99) // 100] AS p99_score,
        avg((score > 0.5)::INT) AS alert_rate,
        lag(run_id) OVER (PARTITION BY model_id ORDER BY run_id) AS previous_run_id
    FROM scores
    GROUP BY run_id, model_id
), gaps AS (
    SELECT r.run_id,
        count(*) FILTER (s.run_id = r.run_id) OVER upto / r.scores
            - count(*) FILTER (s.run_id = p.run_id) OVER upto / p.scores AS gap
    FROM runs r
    JOIN runs p ON p.run_id = r.previous_run_id
    JOIN scores s ON s.run_id IN (r.run_id, p.run_id)
    WINDOW upto AS (PARTITION BY r.run_id ORDER BY score)
)
SELECT *, (SELECT max(abs(gap)) FROM gaps WHERE run_id = runs.run_id) AS ks_distance
FROM runs
