-- Rings of cards that shared devices connect: the lowest card number spreads until nothing changes.
WITH RECURSIVE links AS (
    FROM (
        SELECT card1, DeviceKey FROM train_transaction JOIN train_identity USING (TransactionID)
        UNION
        SELECT card1, DeviceKey FROM test_transaction JOIN test_identity USING (TransactionID)
    )
    WHERE card1 IS NOT NULL AND DeviceKey IS NOT NULL
), cards AS (
    SELECT card1, count(*) FILTER (isFraud = 1) AS frauds
    FROM (
        SELECT TransactionID, card1, isFraud FROM train_transaction
        UNION
        SELECT TransactionID, card1, NULL FROM test_transaction
    )
    WHERE card1 IS NOT NULL
    GROUP BY card1
), rings (card1, ring_id) USING KEY (card1) AS (
    SELECT card1, card1 FROM cards
    UNION ALL
    SELECT l.card1, min(offer)
    FROM (SELECT DeviceKey, min(ring_id) AS offer FROM rings JOIN links USING (card1) GROUP BY ALL)
    JOIN links l USING (DeviceKey)
    JOIN recurring.rings known ON known.card1 = l.card1
    WHERE offer < known.ring_id
    GROUP BY l.card1
), devices AS (
    SELECT ring_id, count(DISTINCT DeviceKey) AS n FROM rings JOIN links USING (card1) GROUP BY ALL
)
SELECT card1, ring_id,
    count(*) OVER ring AS ring_cards,
    coalesce(n, 0) AS ring_devices,
    (sum(frauds) OVER ring)::BIGINT AS ring_frauds
FROM rings
JOIN cards USING (card1)
LEFT JOIN devices USING (ring_id)
WINDOW ring AS (PARTITION BY ring_id)
