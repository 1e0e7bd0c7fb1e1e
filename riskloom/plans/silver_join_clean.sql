-- The training transactions with their identity rows, and 0 in every numeric gap.
WITH joined AS (
    FROM train_transaction LEFT JOIN train_identity USING (TransactionID)
), typed AS (
    SELECT
        COLUMNS('^(Transaction(ID|DT)|isFraud|card1|C[0-9]+)$') AS "whole \0",
        COLUMNS('^(TransactionAmt|card[235]|(addr|dist|D|V)[0-9]+)$') AS "real \0",
        COLUMNS('^id_(0[1-9]|1[0134789]|2[012456]|32)$') AS "real \0",
        COLUMNS('^(ProductCD|card[46]|._emaildomain|M[0-9]|recurring|.*_at)$') AS "other \0",
        COLUMNS('^(Device.*|id_(1[256]|2[3789]|3[013-8]))$') AS "other \0"
    FROM joined
), filled AS (
    SELECT
        coalesce(COLUMNS('^whole (.*)'), 0) AS "\1",
        CASE WHEN isfinite(COLUMNS('^real (.*)')) THEN COLUMNS('^real (.*)') ELSE 0 END AS "\1",
        COLUMNS('^other (.*)') AS "\1"
    FROM typed
)
-- The empty first branch puts the columns back in table order.
(FROM joined WHERE false)
UNION ALL BY NAME
FROM filled
