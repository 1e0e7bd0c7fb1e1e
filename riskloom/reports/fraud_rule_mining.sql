-- Every subset of each labelled transaction's conditions, counted and held against the bounds.
WITH labelled AS (
    SELECT DISTINCT TransactionID, isFraud, ProductCD, card4, card6, P_emaildomain, R_emaildomain,
        M1, M2, M3, M4, M5, M6, M7, M8, M9
    FROM train_transaction
    WHERE isFraud IS NOT NULL
), baskets AS (
    SELECT
        list_filter(
            list_transform(
                [ProductCD, card4, card6, P_emaildomain, R_emaildomain,
                    M1, M2, M3, M4, M5, M6, M7, M8, M9],
                lambda value, place: ['ProductCD', 'card4', 'card6', 'P_emaildomain',
                    'R_emaildomain', 'M1', 'M2', 'M3', 'M4', 'M5', 'M6', 'M7', 'M8', 'M9'][place]
                    || '=' || nullif(lower(trim(value, ' ')), '')
            ),
            lambda condition: condition IS NOT NULL
        ) AS met,
        count(*) AS transactions,
        count(*) FILTER (isFraud = 1) AS frauds
    FROM labelled
    GROUP BY met
), subsets AS (
    SELECT list_filter(met, lambda condition, place: (mask >> (place - 1)) & 1 = 1) AS chosen,
        transactions, frauds
    FROM (SELECT *, unnest(range(1, 1 << len(met))) AS mask FROM baskets)
), rules AS (
    SELECT array_to_string(chosen, ' & ') AS rule, len(chosen)::INT AS conditions,
        sum(transactions) AS matched, sum(frauds) AS caught,
        (SELECT sum(transactions) FROM baskets) AS total,
        (SELECT sum(frauds) FROM baskets) AS all_frauds
    FROM subsets
    GROUP BY rule, conditions
)
SELECT rule, conditions, matched::BIGINT AS transactions, caught::BIGINT AS frauds,
    caught * total / (matched * all_frauds) AS lift
FROM rules
WHERE caught >= 5 AND 100 * caught >= all_frauds AND caught * total >= 3 * matched * all_frauds
