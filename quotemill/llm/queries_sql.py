"""Brute-force DuckDB reference queries, used to independently verify results on small tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_USABLE_VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS vector, label FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""

_REACHABLE = """reachable(id, other) AS (
    FROM links UNION SELECT r.id, l.other FROM reachable AS r JOIN links AS l ON l.id = r.other)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE vectors AS ({_USABLE_VECTORS}),
links(id, other) AS (
    SELECT a.vec_id, b.vec_id FROM vectors AS a JOIN vectors AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_REACHABLE}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
    coalesce(lowest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings
LEFT JOIN (SELECT id AS vec_id, min(other) AS lowest FROM reachable GROUP BY id) USING (vec_id)"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM lowered)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links(id, other) AS (
    SELECT a.doc_id, b.doc_id FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), {_REACHABLE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM sets
LEFT JOIN (SELECT id AS doc_id, min(other) AS lowest FROM reachable GROUP BY id) USING (doc_id)"""

SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels(level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (
        SELECT sum(source_size - if(capped, 3 * source_size, 0)) / sum(weight) FILTER (NOT capped)
        FROM (SELECT *, weight * level > 3 * source_size AS capped FROM sources))
    FROM levels
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

NEAREST_VECTORS_SQL = f"""
WITH vectors AS ({_USABLE_VECTORS}),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector) AS score
    FROM vectors AS q JOIN vectors AS v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20"""
