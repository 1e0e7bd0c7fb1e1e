-- Feature arrays of the archived CSV delivery; a training column with any text is no feature.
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
    SELECT split_part(dataset, '_', 1) AS split, split_part(dataset, '_', 2) AS source,
        (file_id, line_no) AS line, ordinal, column_name, fields[ordinal] AS text
    FROM parsed
    JOIN headers USING (dataset)
    WHERE line_no > 1
), numeric AS (
    SELECT source, ordinal, column_name
    FROM cells
    WHERE split = 'train' AND column_name NOT IN ('TransactionID', 'isFraud')
    GROUP BY ALL
    HAVING count(text) > 0 AND count(try_cast(text AS DOUBLE)) = count(text)
), records AS (
    SELECT split, source, map_from_entries(list((column_name, text))) AS record,
        record['TransactionID']::BIGINT AS id
    FROM cells
    GROUP BY split, source, line
), joined AS (
    SELECT t.split, t.id, t.record AS paying, i.record AS device,
        (SELECT list(column_name ORDER BY source DESC, ordinal) FROM numeric) AS names
    FROM records t
    LEFT JOIN records i ON i.source = 'identity' AND i.split = t.split AND i.id = t.id
    WHERE t.source = 'transaction'
)
SELECT split, coalesce(id, 0) AS TransactionID,
    CASE WHEN split = 'train' THEN coalesce(paying['isFraud']::INT, 0) END AS isFraud,
    list_transform(
        list_transform(names, lambda name: coalesce(paying[name], device[name])),
        lambda text: CASE
            WHEN text = 'true' THEN 1
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE
            ELSE 0
        END
    ) AS features
FROM joined
