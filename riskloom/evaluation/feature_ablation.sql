-- Log loss and alerts of the newest model on the labelled training rows, with each feature at 0.
WITH terms AS (
    SELECT intercept, generate_subscripts(terms, 1) AS place, unnest(terms, recursive := true)
    FROM saved_models
    WHERE model_id = (SELECT max(model_id) FROM saved_models)
), joined AS (
    SELECT row_number() OVER () AS row_no, TransactionID AS id, isFraud AS label,
        COLUMNS(*)::VARCHAR
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
), cells AS (
    SELECT row_no, id, label, feature,
        CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END AS value
    FROM joined UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_no, id, label))))
), ablated AS (
    SELECT label, feature,
        intercept + sum(coalesce(weight * value, 0)) OVER (PARTITION BY row_no) AS z,
        z - coalesce(weight * value, 0) AS z_without
    FROM (SELECT DISTINCT row_no, label FROM cells WHERE label IS NOT NULL)
    JOIN terms ON true
    LEFT JOIN cells USING (row_no, label, feature)
)
SELECT feature,
    avg(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS base_log_loss,
    avg(greatest(z_without, 0) - z_without * label + ln(1 + exp(-abs(z_without)))) AS log_loss,
    count(*) FILTER (z > 0 AND z_without <= 0) AS alerts_lost,
    count(*) FILTER (z <= 0 AND z_without > 0) AS alerts_gained
FROM ablated
GROUP BY feature
