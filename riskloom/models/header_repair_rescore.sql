-- The newest saved model applied to every joined test row, by exact and by loose column names.
WITH terms AS (
    SELECT intercept, generate_subscripts(terms, 1) AS place, unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_id = (SELECT max(model_id) FROM saved_models)
), joined AS (
    SELECT row_number() OVER () AS row_no, TransactionID AS id, COLUMNS(*)::VARCHAR
    FROM (FROM test_transaction LEFT JOIN test_identity USING (TransactionID))
), cells AS (
    SELECT row_no, id, feature,
        CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END AS value
    FROM joined UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_no, id))))
)
SELECT id AS TransactionID,
    1 / (1 + exp(-intercept - sum(weight * value) FILTER (c.feature = t.feature)))
        AS probability_as_is,
    1 / (1 + exp(-intercept - sum(weight * value))) AS probability_repaired,
    (probability_as_is > 0.5) <> (probability_repaired > 0.5) AS alert_changed
FROM cells c
JOIN terms t ON lower(replace(c.feature, '_', '')) = lower(replace(t.feature, '_', ''))
GROUP BY row_no, id, intercept
