-- Control totals of every archived transaction file under its declared types.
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
), typed AS (
    SELECT file_id, dataset,
        CASE WHEN fields[1] SIMILAR TO '[+-]?[0-9]+' THEN try_cast(fields[1] AS BIGINT) END AS id,
        CASE WHEN fields[ordinal] SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
            THEN fields[ordinal]::DOUBLE
        END AS amount
    FROM parsed
    JOIN headers USING (dataset)
    WHERE line_no > 1 AND column_name = 'TransactionAmt'
)
SELECT file_id, dataset, count(*) AS row_count,
    count(*) - count(id) AS null_ids,
    count(*) - count(amount) AS missing_amounts,
    coalesce(sum(amount), 0) AS amount_sum
FROM typed
GROUP BY ALL
