-- The training features in order, from the joined test rows; those that test lacks are 0.
WITH joined AS (
    SELECT TransactionID,
        COLUMNS('^(Transaction(DT|Amt)|card[1235]|(addr|dist)[12]|[CD][0-9]+)$'),
        NULL AS D15,
        COLUMNS('^V([1-3]?[0-9]|4[0-8])$'),
        COLUMNS('^id_0[1-4]$'),
        NULL AS id_05, NULL AS id_06, NULL AS id_07, NULL AS id_08, NULL AS id_09,
        COLUMNS('^id_(1[0134789]|2[012456]|32)$')
    FROM (FROM test_transaction LEFT JOIN test_identity USING (TransactionID))
), numbers AS (
    SELECT TransactionID, try_cast(COLUMNS(* EXCLUDE (TransactionID)) AS DOUBLE) AS "\0"
    FROM joined
)
SELECT TransactionID,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (TransactionID)))
        THEN COLUMNS(* EXCLUDE (TransactionID))
        ELSE 0
    END AS "\0"
FROM numbers
