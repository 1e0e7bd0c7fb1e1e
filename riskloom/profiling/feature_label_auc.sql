-- Rank-sum ROC AUC and class means of each zero-filled feature of the labelled training rows.
WITH joined AS (
    SELECT isFraud,
        COLUMNS('^(Transaction(DT|Amt)|card[1235]|(addr|dist)[12]|[CDV][0-9]+)$')::DOUBLE,
        COLUMNS('^id_(0[1-9]|1[0134789]|2[012456]|32)$')::DOUBLE
    FROM (FROM train_transaction LEFT JOIN train_identity USING (TransactionID))
    WHERE isFraud IS NOT NULL
), cells AS (
    SELECT isFraud, feature, if(isfinite(raw), raw, 0) AS value,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM joined UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (isFraud))))
)
SELECT feature,
    (sum(midrank * isFraud) - sum(isFraud) * (sum(isFraud) + 1) / 2)
        / nullif(sum(isFraud) * sum(1 - isFraud), 0) AS roc_auc,
    avg(value) FILTER (isFraud = 1) AS mean_fraud,
    avg(value) FILTER (isFraud = 0) AS mean_legit,
    count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY feature
