WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), phrases AS (
    SELECT item_id, size, words[place] AS opening, words[place:place + size - 1] AS phrase
    FROM (SELECT *, least(len(words), 13) AS size, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NULL)
    WHERE place + size - 1 <= len(words)
), places AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts WHERE doc_id NOTNULL)
), matches AS (
    SELECT doc_id, item_id, place, size FROM places JOIN phrases ON ahead = phrase WHERE size = 13
    UNION ALL
    SELECT doc_id, item_id, place, size FROM places JOIN phrases ON word = opening WHERE size < 13 AND ahead[:size] = phrase
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM matches) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id NOTNULL
