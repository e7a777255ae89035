-- Documents are joined on every shingle that they share.
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc, doc_id,
        list_distinct([
            array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
        ]) AS shingles
    FROM docs
), postings AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc != b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc, doc_id) AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (doc)
)
SELECT doc_id,
    len(shingles) AS n_shingles,
    component_id,
    (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets JOIN (SELECT doc, min(doc_id) AS component_id FROM reached GROUP BY doc) USING (doc)
