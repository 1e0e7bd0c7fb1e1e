-- Values, unseen values and total variation distance of the text columns of both splits.
WITH shared AS (
    SELECT split_part(table_name, '_', 2) AS source, column_name
    FROM information_schema.columns
    WHERE table_name SIMILAR TO '(train|test)_(transaction|identity)' AND data_type = 'VARCHAR'
    GROUP BY ALL
    HAVING count(*) = 2
), texts AS (
    SELECT 'transaction' AS source, true AS is_train, COLUMNS(*)::VARCHAR FROM train_transaction
    UNION ALL BY NAME
    SELECT 'transaction' AS source, false AS is_train, COLUMNS(*)::VARCHAR FROM test_transaction
    UNION ALL BY NAME
    SELECT 'identity' AS source, true AS is_train, COLUMNS(*)::VARCHAR FROM train_identity
    UNION ALL BY NAME
    SELECT 'identity' AS source, false AS is_train, COLUMNS(*)::VARCHAR FROM test_identity
), counts AS (
    SELECT source, column_name, coalesce(nullif(lower(trim(text, ' ')), ''), '(none)') AS value,
        count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS test
    FROM texts
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source, is_train))))
    JOIN shared USING (source, column_name)
    GROUP BY ALL
), gaps AS (
    SELECT *, train / nullif(sum(train) OVER same, 0) - test / nullif(sum(test) OVER same, 0) AS gap
    FROM counts
    WINDOW same AS (PARTITION BY source, column_name)
)
SELECT source, column_name,
    count(*) FILTER (train > 0) AS train_values,
    count(*) FILTER (test > 0) AS test_values,
    count(*) FILTER (train = 0) AS unseen_values,
    sum(if(train = 0, test, 0))::BIGINT AS unseen_rows,
    sum(abs(gap)) / 2 AS distance
FROM gaps
GROUP BY ALL
