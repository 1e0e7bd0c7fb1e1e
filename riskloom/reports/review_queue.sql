-- Each day's twenty scored payments with the highest expected loss.
WITH scores AS (
    SELECT TransactionID, fraud_probability AS score
    FROM past_predictions
    WHERE fraud_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY run_id DESC, score DESC) = 1
), payments AS (
    SELECT DISTINCT TransactionID, floor(TransactionDT / 86400)::BIGINT AS day_no, card1,
        TransactionAmt
    FROM train_transaction
    WHERE TransactionAmt > 0 AND NOT isnan(TransactionAmt)
)
SELECT day_no,
    row_number() OVER (
        PARTITION BY day_no ORDER BY score * TransactionAmt DESC, TransactionID
    )::INT AS queue_rank,
    TransactionID, card1, score AS fraud_probability, score * TransactionAmt AS expected_loss
FROM payments
JOIN scores USING (TransactionID)
QUALIFY queue_rank <= 20
