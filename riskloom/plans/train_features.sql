-- Id, label and every numeric column of the joined training rows as a double without gaps.
WITH joined AS (
    SELECT TransactionID, isFraud,
        COLUMNS('^(Transaction(DT|Amt)|card[1235]|(addr|dist)[12]|[CDV][0-9]+)$')::DOUBLE,
        COLUMNS('^id_(0[1-9]|1[0134789]|2[012456]|32)$')::DOUBLE
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
)
SELECT TransactionID, coalesce(isFraud, 0) AS isFraud,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (TransactionID, isFraud)))
        THEN COLUMNS(* EXCLUDE (TransactionID, isFraud))
        ELSE 0
    END AS "\0"
FROM joined
