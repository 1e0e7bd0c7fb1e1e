-- The columns of the archived CSV delivery that hold both numbers and text.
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
    SELECT dataset, column_name, file_id, fields[ordinal] AS text,
        text NOT SIMILAR TO ' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN) *'
            AS is_text,
        count(*) OVER (PARTITION BY dataset, column_name, fields[ordinal]) AS occurrences
    FROM parsed
    JOIN headers USING (dataset)
    WHERE line_no > 1
)
SELECT dataset, column_name,
    count(*) FILTER (NOT is_text) AS numbers,
    count(*) FILTER (is_text) AS texts,
    count(DISTINCT file_id) FILTER (is_text) AS files_with_text,
    min(file_id) FILTER (is_text) AS first_file,
    first(text ORDER BY occurrences DESC, text) FILTER (is_text) AS commonest_text
FROM cells
GROUP BY ALL
HAVING numbers > 0 AND texts > 0
