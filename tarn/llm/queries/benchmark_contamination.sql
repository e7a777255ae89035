-- Every window of every item is joined to every run of as many words in every document.
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT row_number() OVER () AS item, coalesce(item_id::VARCHAR, '') AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT item, item_id, size, unnest(range(1, len(words) - size + 2)) AS item_start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
    WHERE size > 0
), runs AS (
    SELECT doc, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc, item, item_id, size, start, start - item_start AS diagonal,
        start - row_number() OVER (PARTITION BY doc, item, start - item_start ORDER BY start) AS streak
    FROM runs JOIN windows USING (run)
), covered AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(start, start + size)) AS word FROM hits)
    GROUP BY doc
), longest AS (
    SELECT doc, max(length) AS longest_match
    FROM (SELECT doc, count(*) + size - 1 AS length FROM hits GROUP BY doc, item, size, diagonal, streak)
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * covered.n_hit >= len(words), false) AS contaminated,
    longest_match
FROM docs LEFT JOIN covered USING (doc) LEFT JOIN longest USING (doc)
