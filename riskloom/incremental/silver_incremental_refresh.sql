-- Daily control totals of the silver table when it is rebuilt in full.
SELECT floor(TransactionDT / 86400)::BIGINT AS day_no,
    count(*) AS row_count,
    count(captured_at) AS rows_with_identity,
    count(*) FILTER (isFraud = 1) AS frauds,
    sum(if(isfinite(TransactionAmt), TransactionAmt, 0)) AS amount_sum,
    strftime(make_timestamp(epoch_us(max(greatest(posted_at, captured_at)))), '%Y-%m') AS last_load
FROM train_transaction
LEFT JOIN train_identity USING (TransactionID)
GROUP BY day_no
