-- Per week of payment, how soon the first report of fraud came.
WITH payments AS (
    SELECT 'train' AS split, TransactionID, TransactionDT FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, TransactionDT FROM test_transaction
), delays AS (
    SELECT floor(TransactionDT / 604800)::BIGINT AS week_no,
        (epoch_us(min(reported_at)) - (1704067200 + TransactionDT) * 1000000) / 1000000 AS waited,
        if(waited < 0, 0, waited) AS delay
    FROM payments
    LEFT JOIN (FROM fraud_reports WHERE lower(trim(verdict, ' ')) = 'fraud') USING (TransactionID)
    GROUP BY split, TransactionID, TransactionDT
)
SELECT week_no, count(*) AS transactions, count(delay) AS reported,
    count(*) FILTER (delay <= 7 * 86400) AS within_7d,
    count(*) FILTER (delay <= 30 * 86400) AS within_30d,
    count(*) FILTER (delay <= 60 * 86400) AS within_60d,
    median(delay) / 86400 AS median_delay_days
FROM delays
GROUP BY week_no
