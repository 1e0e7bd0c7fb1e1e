-- Frequency rank and share, learned on train, of the text columns of each test transaction.
WITH texts AS (
    SELECT column_name, ordinal_position
    FROM information_schema.columns
    WHERE table_name = 'train_transaction' AND data_type = 'VARCHAR'
), payments AS (
    SELECT DISTINCT 'train' AS split, TransactionID AS id, COLUMNS(*)::VARCHAR
    FROM train_transaction
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS split, TransactionID AS id, COLUMNS(*)::VARCHAR FROM test_transaction
), cells AS (
    SELECT split, id, ordinal_position AS place,
        coalesce(nullif(lower(trim(text, ' ')), ''), '(none)') AS value
    FROM payments UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (split, id))))
    JOIN texts USING (column_name)
), vocabulary AS (
    SELECT place, value,
        row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, value) - 1 AS code,
        count(*) / sum(count(*)) OVER (PARTITION BY place) AS frequency
    FROM cells
    WHERE split = 'train'
    GROUP BY place, value
)
SELECT id AS TransactionID,
    list(coalesce(code, known, 0)::INT ORDER BY place) AS codes,
    list(coalesce(frequency, 0) ORDER BY place) AS frequencies
FROM cells
LEFT JOIN vocabulary USING (place, value)
LEFT JOIN (SELECT place, count(*) AS known FROM vocabulary GROUP BY place) USING (place)
WHERE split = 'test'
GROUP BY id
