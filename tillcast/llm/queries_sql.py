"""DuckDB reference SQL for the corpus query results that do not depend on a model or on random sampling."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

WORDS_PER_DOCUMENT_AND_SOURCE = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
)
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM sized
"""

SHINGLE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), held AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(length - 3, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM held own JOIN held other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT overlap.doc_id, other_id
    FROM overlap JOIN sized own ON own.doc_id = overlap.doc_id JOIN sized other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (own.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sized JOIN reached USING (doc_id) GROUP BY ALL
"""


def _assignment_cte(step: int) -> str:
    return f"""assigned_{step} AS MATERIALIZED (
    SELECT vec_id, label, part, piece, entry,
           list_sum(list_transform(piece, lambda x, i: (x - centre[i]) ** 2)) AS error
    FROM pieces JOIN book_{step} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""


def _centroid_update_cte(step: int) -> str:
    return f"""book_{step + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(means, centre) AS centre
    FROM book_{step} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS means FROM (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT part, entry, unnest(piece) AS x, generate_subscripts(piece, 1) AS place FROM assigned_{step})
            GROUP BY ALL
        ) GROUP BY ALL
    ) USING (part, entry)
)"""


EMBEDDING_CODES = f"""
WITH pieces AS (
    SELECT vec_id, label, part, list_transform(
        embedding[part * len(embedding) // 4 + 1 : (part + 1) * len(embedding) // 4],
        lambda x: floor(1024 * x::DOUBLE)::BIGINT
    ) AS piece
    FROM embeddings, range(4) AS parts(part)
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), book_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
    FROM pieces QUALIFY entry < 256
), {", ".join(f"{_assignment_cte(step)}, {_centroid_update_cte(step)}" for step in range(4))}, {_assignment_cte(4)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error,
       sum(sum(error)) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM book_4)
           AS codebooks_sha256
FROM assigned_4 GROUP BY vec_id, label
"""

STANDARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""
