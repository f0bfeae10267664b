WITH RECURSIVE usable AS (
    SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached(vec_id, member) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON one = member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(member) AS component_id, vec_id = min(member) AS kept
FROM reached GROUP BY vec_id
