"""DuckDB versions of the corpus queries expressible in SQL, using brute-force pairwise comparison."""

_WORD = r"'[^\x20\x09-\x0D]+'"

# Connected components. Requires ``nodes(id)`` and ``links(a, b)`` with edges in both directions.
_COMPONENTS = """
reached (id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
),
judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM split WHERE len(w) > 0
),
nodes AS (
    SELECT doc_id AS id, count(s) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY id
),
overlapping AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (s) GROUP BY a, b
),
links AS (
    SELECT a, b FROM overlapping JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
),{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id <> y.id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.95
),{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""
