-- Names, major versions and screen size parsed from the free-text identity fields.
WITH devices AS (
    SELECT 'train' AS split, TransactionID, id_30, id_31, id_33 FROM train_identity
    UNION ALL
    SELECT 'test', TransactionID, id_30, id_31, id_33 FROM test_identity
), pieces AS (
    SELECT split, TransactionID,
        regexp_replace(lower(id_30), '(?s)[0-9].*', '') AS system_text,
        regexp_replace(lower(id_31), '(?s)[0-9].*', '') AS browser_text,
        regexp_extract(id_30, '[0-9]+') AS system_digits,
        regexp_extract(id_31, '[0-9]+') AS browser_digits,
        lower(trim(id_33, ' ')) AS screen,
        CASE WHEN screen SIMILAR TO '[0-9]{1,5}x[0-9]{1,5}'
            THEN string_split(screen, 'x')::INT[]
        END AS size
    FROM devices
    WHERE TransactionID IS NOT NULL
)
SELECT split, TransactionID,
    nullif(trim(system_text, ' '), '') AS system_name,
    CASE WHEN length(system_digits) BETWEEN 1 AND 9 THEN system_digits::INT END AS system_major,
    nullif(trim(browser_text, ' '), '') AS browser_name,
    CASE WHEN length(browser_digits) BETWEEN 1 AND 9 THEN browser_digits::INT END AS browser_major,
    CASE WHEN list_min(size) > 0 THEN size[1] END AS screen_width,
    CASE WHEN list_min(size) > 0 THEN size[2] END AS screen_height
FROM pieces
