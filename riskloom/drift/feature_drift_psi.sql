-- Population stability index of each feature over its exact training deciles.
WITH features AS (
    SELECT column_name AS feature, table_name, data_type,
        row_number() OVER (ORDER BY table_name DESC, ordinal_position) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('train_transaction', 'train_identity')
        AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
        AND column_name NOT IN ('TransactionID', 'isFraud')
), joined AS (
    SELECT true AS is_train, COLUMNS(*)::VARCHAR
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
    UNION ALL BY NAME
    SELECT false AS is_train, COLUMNS(*)::VARCHAR
    FROM (FROM test_transaction LEFT JOIN test_identity USING (TransactionID))
), cells AS (
    SELECT is_train, feature,
        CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END AS value
    FROM joined UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (is_train))))
), deciles AS (
    SELECT feature,
        list_distinct(
            list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])
        ) AS cuts,
        train_mean, test_mean
    FROM (
        SELECT feature, list_sort(list(value) FILTER (is_train)) AS sorted,
            avg(value) FILTER (is_train) AS train_mean,
            avg(value) FILTER (NOT is_train) AS test_mean
        FROM cells
        SEMI JOIN features USING (feature)
        GROUP BY feature
    )
), binned AS (
    SELECT feature, len(list_filter(cuts, lambda cut: cut < value)) AS bin, is_train
    FROM cells
    JOIN deciles USING (feature)
    UNION ALL
    SELECT feature, unnest(range(len(cuts) + 1)), NULL FROM deciles
), smoothed AS (
    SELECT feature,
        count(*) FILTER (is_train) + 0.5 AS train,
        count(*) FILTER (NOT is_train) + 0.5 AS test
    FROM binned
    GROUP BY feature, bin
), shares AS (
    SELECT feature, train / sum(train) OVER bins AS train, test / sum(test) OVER bins AS test
    FROM smoothed
    WINDOW bins AS (PARTITION BY feature)
)
SELECT feature, count(*)::INT AS bins, sum((test - train) * ln(test / train)) AS psi,
    train_mean, test_mean
FROM shares
JOIN deciles USING (feature)
GROUP BY ALL
