-- A window is named by the digest of its words, and one of twice the length by that of its halves.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT doc_id, place, md5(array_to_string(list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING), ' ')) AS name
    FROM words
    QUALIFY place + 34 <= n
), repeated(doc_id, place, size, name) AS (
    SELECT doc_id, place, 35::BIGINT, name FROM windows QUALIFY count(*) OVER (PARTITION BY name) > 1
    UNION ALL
    SELECT x.doc_id, x.place, 2 * x.size, md5(x.name || y.name)
    FROM repeated x JOIN repeated y ON y.doc_id = x.doc_id AND y.place = x.place + x.size
    QUALIFY count(*) OVER (PARTITION BY x.name, y.name) > 1
), starts AS (
    SELECT doc_id, place, max(size) AS size FROM repeated GROUP BY ALL
), judged AS (
    SELECT doc_id, place, word, size, count(size) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) > 0 AS removed
    FROM words LEFT JOIN starts USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    coalesce(max(size), 0) AS longest_repeat
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
