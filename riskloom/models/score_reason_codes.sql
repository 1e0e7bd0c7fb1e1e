-- The three largest positive terms of the newest saved model for each test transaction.
WITH terms AS (
    SELECT intercept, generate_subscripts(terms, 1) AS place, unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_id = (SELECT max(model_id) FROM saved_models)
), joined AS (
    SELECT TransactionID AS id, COLUMNS(*)::VARCHAR
    FROM (
        SELECT *
        FROM test_transaction
        LEFT JOIN test_identity USING (TransactionID)
        QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY captured_at DESC) = 1
    )
), cells AS (
    SELECT id, feature,
        CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END AS value
    FROM joined UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id AS TransactionID,
    row_number() OVER (PARTITION BY id ORDER BY weight * value DESC, place)::INT AS reason_rank,
    feature, value AS feature_value, weight * value AS contribution
FROM cells
JOIN terms USING (feature)
WHERE weight * value > 0
QUALIFY reason_rank <= 3
