"""Reference DuckDB SQL queries used to validate the reports under their default settings."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 49)) AS start,
        unnest([bytes[i + 1 : i + 50] FOR i IN range(n_bytes - 49)]) AS content
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
gaps AS (SELECT *, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS previous_end FROM repeated),
spans AS (
    SELECT doc_id, max(start) + 50 AS last_end,
        list([coalesce(previous_end, 0), start] ORDER BY start) FILTER (start > coalesce(previous_end, -1)) AS before
    FROM gaps GROUP BY doc_id
),
kept AS (
    SELECT doc_id, n_bytes, coalesce(len(before), 0) AS n_spans,
        list_reduce(
            [bytes[gap[1] + 1 : gap[2]] FOR gap IN coalesce(before, [])]
            || [bytes[coalesce(last_end, 0) + 1 : n_bytes]],
            lambda joined, part: joined || part
        ) AS rest
    FROM texts LEFT JOIN spans USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM kept
"""

REPEATED_WORDS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start,
        unnest([array_to_string(words[i + 1 : i + 50], ' ') FOR i IN range(len(words) - 49)]) AS content
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, {_WORD_PATTERN}) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, greatest(len(words) - 2, least(len(words), 1)) AS starts,
        list_distinct([array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(starts)]) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors found ON asking.vec_id <> found.vec_id WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
