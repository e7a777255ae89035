-- Every vector is compared with every other.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, embedding::DOUBLE[] AS components FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN components]) AND list_bool_or([x != 0 FOR x IN components])
), links AS MATERIALIZED (
    SELECT a.number, b.number AS other
    FROM usable a JOIN usable b ON a.number != b.number
    WHERE CASE WHEN len(a.components) = len(b.components)
        THEN list_cosine_similarity(a.components, b.components) >= 0.9 END
), reached(number, vec_id) AS (
    SELECT number, vec_id FROM vectors
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (number)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.number = vectors.number) AS n_links,
    component_id,
    component_id IS NOT DISTINCT FROM vec_id AS kept
FROM vectors JOIN (SELECT number, min(vec_id) AS component_id FROM reached GROUP BY number) USING (number)
