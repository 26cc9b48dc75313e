"""Brute-force reference implementations of some of the text queries in DuckDB SQL."""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    overlapping AS (
        SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT overlapping.doc_id, other_id
        FROM overlapping
        JOIN sizes AS one ON one.doc_id = overlapping.doc_id
        JOIN sizes AS other ON other.doc_id = other_id
        WHERE 100 * shared >= 80 * (one.size + other.size - shared)
    ),
    reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other_id
        FROM reached JOIN links ON links.doc_id = reached.other_id
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id)
    GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ),
    scored AS (
        SELECT asked.vec_id AS query_id, stored.vec_id,
               list_inner_product(asked.vector, stored.vector)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS stored ON asked.vec_id <> stored.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""
