-- The lower training median of each column numeric in both tables, and the effect of filling.
WITH shared AS (
    SELECT column_name
    FROM information_schema.columns
    WHERE table_name IN ('train_transaction', 'test_transaction')
        AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND column_name <> 'TransactionID'
    GROUP BY column_name
    HAVING count(*) = 2
), payments AS (
    SELECT 'train' AS split, COLUMNS(*)::VARCHAR FROM train_transaction
    UNION ALL BY NAME
    SELECT 'test' AS split, COLUMNS(*)::VARCHAR FROM test_transaction
), cells AS (
    SELECT split, column_name, nullif(try_cast(text AS DOUBLE), 'NaN') AS value
    FROM payments UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (split))))
    JOIN shared USING (column_name)
), medians AS (
    SELECT column_name,
        coalesce(quantile_disc(value, 0.5) FILTER (split = 'train'), 0) AS fill_value
    FROM cells
    GROUP BY column_name
)
SELECT column_name, fill_value,
    count(*) FILTER (split = 'train' AND value IS NULL) AS train_filled,
    count(*) FILTER (split = 'test' AND value IS NULL) AS test_filled,
    avg(coalesce(value, fill_value)) FILTER (split = 'train') AS train_mean,
    avg(coalesce(value, fill_value)) FILTER (split = 'test') AS test_mean
FROM cells
JOIN medians USING (column_name)
GROUP BY ALL
