-- Per model and cost of a review, the threshold that saves most money, if any saves some.
WITH cases AS (
    SELECT model_id, fraud_probability AS score,
        isFraud * if(isnan(TransactionAmt), 0, greatest(round(TransactionAmt * 100), 0)) AS cents
    FROM past_predictions
    JOIN scoring_runs USING (run_id)
    JOIN train_transaction USING (TransactionID)
    WHERE fraud_probability BETWEEN 0 AND 1 AND isFraud IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, TransactionID ORDER BY run_id DESC, score DESC
    ) = 1
), options AS (
    SELECT model_id, score, unnest([100, 500, 2500]) AS review_cents,
        count(*) OVER flagged AS alerts, (sum(cents) OVER flagged)::BIGINT AS stopped_cents
    FROM cases
    WINDOW flagged AS (PARTITION BY model_id ORDER BY score DESC)
)
SELECT model_id, review_cents, stopped_cents - review_cents * alerts AS saved_cents,
    score AS threshold, alerts, stopped_cents
FROM (FROM options UNION SELECT model_id, NULL, review_cents, 0, 0 FROM options)
QUALIFY row_number() OVER (
    PARTITION BY model_id, review_cents ORDER BY saved_cents DESC, alerts
) = 1
