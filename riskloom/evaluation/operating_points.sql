-- Each model's lowest threshold within every false-alarm budget.
WITH cases AS (
    SELECT model_id, TransactionID, fraud_probability AS score, isFraud
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), flagging AS (
    SELECT model_id, score, isFraud,
        sum(isFraud) OVER from_top AS frauds,
        sum(1 - isFraud) OVER from_top AS legit,
        sum(1 - isFraud) OVER (PARTITION BY model_id) AS all_legit
    FROM cases
    WINDOW from_top AS (PARTITION BY model_id ORDER BY score DESC)
), budgeted AS (
    SELECT *, 10000 * legit <= budget_bp * all_legit AS affordable
    FROM (SELECT *, unnest([10, 50, 100, 500]) AS budget_bp FROM flagging)
)
SELECT model_id, budget_bp,
    min(score) FILTER (affordable) AS threshold,
    count(*) FILTER (affordable AND isFraud = 1) AS caught,
    count(*) FILTER (affordable AND isFraud = 0) AS false_alarms,
    caught / nullif(sum(isFraud), 0) AS recall
FROM budgeted
GROUP BY model_id, budget_bp
