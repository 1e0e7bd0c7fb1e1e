-- Every stretch of time in which a card's last known region and mail domain stay the same.
WITH payments AS (
    SELECT card1, TransactionDT, TransactionID, split,
        CASE WHEN NOT isnan(addr1) THEN addr1 END AS region,
        nullif(lower(trim(P_emaildomain, ' ')), '') AS mail_domain
    FROM (
        SELECT card1, TransactionDT, TransactionID, addr1, P_emaildomain, 0 AS split
        FROM train_transaction
        UNION
        SELECT card1, TransactionDT, TransactionID, addr1, P_emaildomain, 1 FROM test_transaction
    )
    WHERE card1 IS NOT NULL
), profiles AS (
    SELECT card1, TransactionDT AS valid_from,
        last_value(region IGNORE NULLS) OVER so_far AS region,
        last_value(mail_domain IGNORE NULLS) OVER so_far AS mail_domain
    FROM payments
    WINDOW so_far AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID, split)
    QUALIFY lead(TransactionDT) OVER so_far IS DISTINCT FROM TransactionDT
), starts AS (
    FROM profiles
    WINDOW seconds AS (PARTITION BY card1 ORDER BY valid_from)
    QUALIFY row_number() OVER seconds = 1
        OR region IS DISTINCT FROM lag(region) OVER seconds
        OR mail_domain IS DISTINCT FROM lag(mail_domain) OVER seconds
)
SELECT card1, row_number() OVER versions AS version_no, region, mail_domain, valid_from,
    lead(valid_from) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY card1 ORDER BY valid_from)
