"""Plain DuckDB versions of the reports that SQL can fully express, not optimized for scale."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            generate_series(1, greatest(len(words) - 2, 1)),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
        )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT
    doc_id,
    coalesce(min(n_shingles), 0) AS n_shingles,
    min(member) AS component_id,
    doc_id = min(member) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
),
lines AS (
    SELECT
        *,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
            AS normalised
    FROM (
        SELECT
            doc_id,
            source,
            md5(text) AS content,
            count(DISTINCT md5(text)) OVER (PARTITION BY source) AS host_texts,
            unnest(string_split(text, chr(10))) AS line
        FROM split
    )
    WHERE len(normalised) > 0
),
judged_lines AS (
    SELECT *, texts > 10 OR (texts >= 4 AND 100 * texts > 30 * host_texts) AS is_removed
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS texts FROM lines
    )
),
line_counts AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS dup_lines,
        count(*) FILTER (is_removed) AS removed_lines,
        sum(len(normalised)) FILTER (is_removed) AS removed_words
    FROM judged_lines
    GROUP BY doc_id
),
placed_words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed_words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (
        FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
    coalesce(removed_lines, 0) AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM split LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
