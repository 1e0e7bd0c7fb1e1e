-- Per archived file, how many lines fit the schema of the typed table of the same name.
WITH parsed AS (
    SELECT dataset, file_id, line_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM csv_lines
    WHERE line <> ''
), cells AS (
    SELECT file_id, line_no, fields, fields[ordinal_position] AS text,
        CASE data_type
            WHEN 'INTEGER' THEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS INT) IS NOT NULL
            WHEN 'BIGINT'
                THEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'DOUBLE'
                THEN text SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN'
            WHEN 'BOOLEAN' THEN lower(text) IN ('true', 'false')
            WHEN 'VARCHAR' THEN true
            ELSE length(text) = 19 AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        END AS fits
    FROM parsed
    JOIN information_schema.columns ON table_name = dataset
    WHERE line_no > 1
), outcomes AS (
    SELECT file_id,
        CASE
            WHEN len(fields) <> count(*) THEN 'wrong_width'
            WHEN NOT bool_and(text IS NULL OR fits) THEN 'bad_value'
            WHEN fields[1] IS NULL THEN 'missing_key'
            ELSE 'accepted'
        END AS outcome
    FROM cells
    GROUP BY file_id, line_no, fields
)
SELECT file_id, dataset,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'missing_key') AS missing_key
FROM (SELECT DISTINCT file_id, dataset FROM csv_lines)
LEFT JOIN outcomes USING (file_id)
GROUP BY ALL
