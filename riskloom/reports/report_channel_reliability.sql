-- Per channel, its verdicts and those that the last decisive report on the payment contradicts.
WITH reports AS (
    SELECT DISTINCT report_id, TransactionID, reported_at,
        coalesce(nullif(lower(trim(channel, ' ')), ''), '(none)') AS channel,
        CASE lower(trim(verdict, ' ')) WHEN 'fraud' THEN 1 WHEN 'cleared' THEN 0 END AS said
    FROM fraud_reports
    WHERE TransactionID IS NOT NULL
), settled AS (
    SELECT channel, said,
        first(said) OVER (
            PARTITION BY TransactionID ORDER BY said IS NULL, reported_at DESC, report_id DESC
        ) AS outcome
    FROM reports
)
SELECT channel, count(*) AS reports,
    count(*) FILTER (said = 1) AS fraud_verdicts,
    count(*) FILTER (said = 0) AS cleared_verdicts,
    count(*) FILTER (said <> outcome) AS reversed_verdicts,
    reversed_verdicts / nullif(count(said), 0) AS reversal_rate
FROM settled
GROUP BY channel
