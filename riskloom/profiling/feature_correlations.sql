-- Pearson correlation of every two zero-filled features of the joined training rows.
WITH features AS (
    SELECT column_name AS feature, table_name, data_type,
        row_number() OVER (ORDER BY table_name DESC, ordinal_position) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('train_transaction', 'train_identity')
        AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
        AND column_name NOT IN ('TransactionID', 'isFraud')
), joined AS (
    SELECT row_number() OVER () AS row_no,
        COLUMNS('^(Transaction(DT|Amt)|card[1235]|(addr|dist)[12]|[CDV][0-9]+)$')::DOUBLE,
        COLUMNS('^id_(0[1-9]|1[0134789]|2[012456]|32)$')::DOUBLE
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
), cells AS (
    SELECT row_no, feature, if(isfinite(raw), raw, 0) AS value,
        value - avg(value) OVER (PARTITION BY feature) AS centred
    FROM joined UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_no))))
), series AS (
    SELECT feature, ordinal, list(centred ORDER BY row_no) AS points,
        min(value) < max(value) AS varies
    FROM cells
    JOIN features USING (feature)
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN a.varies AND b.varies THEN list_cosine_similarity(a.points, b.points) END
        AS correlation
FROM series a
JOIN series b ON a.ordinal < b.ordinal
