-- Inferred type and control totals of every column of the archived CSV delivery.
WITH parsed AS (
    SELECT dataset, file_id, line_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM csv_lines
    WHERE line <> ''
), headers AS (
    SELECT DISTINCT dataset, generate_subscripts(fields, 1) AS ordinal,
        unnest(fields) AS column_name
    FROM parsed
    WHERE line_no = 1
), cells AS (
    SELECT h.dataset, ordinal, column_name, line_no, fields[ordinal] AS text
    FROM headers h
    LEFT JOIN parsed p ON p.dataset = h.dataset AND line_no > 1
)
SELECT dataset, ordinal::INT AS ordinal, column_name,
    CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(text SIMILAR TO '[+-]?[0-9]+')
            AND count(try_cast(text AS INT)) = count(text) THEN 'int'
        WHEN bool_and(text SIMILAR TO '[+-]?[0-9]+')
            AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
        WHEN count(try_cast(text AS DOUBLE)) = count(text) THEN 'double'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
        WHEN count(try_cast(text AS TIMESTAMP)) = count(text) THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(line_no) AS row_count,
    count(line_no) - count(text) AS null_count,
    CASE WHEN data_type IN ('int', 'bigint', 'double')
        THEN sum(try_cast(nullif(text, 'NaN') AS DOUBLE))
    END AS value_sum
FROM cells
GROUP BY dataset, ordinal, column_name
