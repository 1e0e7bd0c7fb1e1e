-- Per feature of the joined training rows, the kinds of gap and the effect of the zero fill.
WITH joined AS (
    SELECT captured_at IS NULL AS alone,
        COLUMNS('^(Transaction(DT|Amt)|card[1235]|(addr|dist)[12]|[CDV][0-9]+)$')::DOUBLE,
        COLUMNS('^id_(0[1-9]|1[0134789]|2[012456]|32)$')::DOUBLE
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
), cells AS (
    SELECT feature, value, if(isnan(value), NULL, value) AS number,
        alone AND feature ^@ 'id_' AS no_row
    FROM joined UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (alone))))
)
SELECT feature,
    count(*) FILTER (no_row) AS unmatched,
    count(*) FILTER (value IS NULL AND NOT no_row) AS nulls,
    count(*) FILTER (isnan(value)) AS nans,
    count(*) FILTER (number = 0) AS zeros,
    count(*) FILTER (number <> 0) AS nonzeros,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_present,
    avg(coalesce(number, 0)) AS mean_filled,
    stddev_samp(coalesce(number, 0)) AS stddev_filled
FROM cells
GROUP BY feature
