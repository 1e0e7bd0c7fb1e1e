-- Every feature against the test column of its name, and the test values that it loses.
WITH features AS (
    SELECT column_name AS feature, table_name, data_type,
        row_number() OVER (ORDER BY table_name DESC, ordinal_position) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('train_transaction', 'train_identity')
        AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
        AND column_name NOT IN ('TransactionID', 'isFraud')
), texts AS (
    SELECT 'train_transaction' AS table_name, COLUMNS(*)::VARCHAR FROM test_transaction
    UNION ALL BY NAME
    SELECT 'train_identity' AS table_name, COLUMNS(*)::VARCHAR FROM test_identity
), counts AS (
    SELECT table_name, column_name,
        count(*) FILTER (text <> 'nan') AS filled,
        count(*) FILTER (isfinite(try_cast(text AS DOUBLE)) IS NOT TRUE) AS unparsed
    FROM texts UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
), offered AS (
    FROM (
        SELECT replace(table_name, 'test', 'train') AS table_name, column_name, data_type,
            ordinal_position
        FROM information_schema.columns
        WHERE table_name IN ('test_transaction', 'test_identity')
    )
    LEFT JOIN counts USING (table_name, column_name)
), type_names (data_type, name) AS (
    VALUES ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'), ('VARCHAR', 'string'),
        ('BOOLEAN', 'boolean')
)
SELECT ordinal::INT AS ordinal, feature,
    (SELECT name FROM type_names WHERE data_type = f.data_type) AS train_type,
    (SELECT name FROM type_names WHERE data_type = same.data_type) AS test_type,
    CASE
        WHEN same.data_type IS NULL THEN 'absent'
        WHEN same.data_type = f.data_type THEN 'same'
        ELSE 'retyped'
    END AS status,
    near.column_name AS lookalike,
    coalesce(if(same.data_type = 'VARCHAR', same.unparsed, near.filled), 0) AS lost_values
FROM features f
LEFT JOIN offered same ON same.table_name = f.table_name AND same.column_name = feature
LEFT JOIN offered near ON near.table_name = f.table_name AND same.column_name IS NULL
    AND lower(replace(near.column_name, '_', '')) = lower(replace(feature, '_', ''))
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY near.ordinal_position) = 1
