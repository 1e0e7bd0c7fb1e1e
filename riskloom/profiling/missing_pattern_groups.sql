-- The columns of each input table, grouped by the very rows in which they are null.
WITH gaps AS (
    SELECT 'train_transaction' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM train_transaction
    UNION ALL BY NAME
    SELECT 'train_identity' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM train_identity
    UNION ALL BY NAME
    SELECT 'test_transaction' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM test_transaction
    UNION ALL BY NAME
    SELECT 'test_identity' AS table_name, COLUMNS(*) IS NULL AS "\0" FROM test_identity
), patterns AS (
    SELECT table_name, column_name, list_sort(list(row_no) FILTER (missing)) AS null_rows
    FROM (SELECT row_number() OVER () AS row_no, * FROM gaps)
        UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (row_no, table_name))))
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(null_rows), 0) AS null_count,
    arg_min(column_name, ordinal_position) OVER alike AS group_leader,
    (count(*) OVER alike)::INT AS group_size
FROM patterns
JOIN information_schema.columns USING (table_name, column_name)
WINDOW alike AS (PARTITION BY table_name, null_rows)
