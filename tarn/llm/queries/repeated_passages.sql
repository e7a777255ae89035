-- Every window of 50 words is spelled out and grouped.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT doc, doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT doc, doc_id, place AS start,
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM placed
    QUALIFY place + 50 <= n_words
), repeated AS (
    SELECT doc, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT doc, unnest(range(start, start + 50)) AS place FROM repeated) USING (doc, place)
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
