-- The transactions without a valid score, scored by the model in force when they were paid.
WITH unscored AS (
    SELECT *,
        coalesce(
            (SELECT max(model_id) FROM saved_models WHERE epoch_us(saved_at) <= paid),
            (SELECT min(model_id) FROM saved_models)
        ) AS in_force
    FROM (SELECT *, (1704067200 + TransactionDT) * 1000000 AS paid FROM train_transaction)
    ANTI JOIN (FROM past_predictions WHERE fraud_probability BETWEEN 0 AND 1) USING (TransactionID)
), joined AS (
    SELECT row_number() OVER () AS row_no, TransactionID AS id, in_force AS model_id,
        COLUMNS(*)::VARCHAR
    FROM (FROM unscored LEFT JOIN train_identity USING (TransactionID))
), cells AS (
    SELECT row_no, id, model_id, feature,
        CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END AS value
    FROM joined
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_no, id, model_id))))
), terms AS (
    SELECT model_id, unnest(terms, recursive := true) FROM saved_models
), scored AS (
    SELECT id, model_id, 1 / (1 + exp(-intercept - coalesce(sum(weight * value), 0))) AS probability
    FROM cells
    JOIN saved_models USING (model_id)
    LEFT JOIN terms USING (model_id, feature)
    GROUP BY row_no, id, model_id, intercept
)
SELECT id AS TransactionID, model_id, max(probability) AS fraud_probability
FROM scored
GROUP BY ALL
