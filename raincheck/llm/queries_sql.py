"""DuckDB equivalents of the corpus queries expressible in SQL. They compare all pairs, so use them on small tables."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_FOLDED_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components, labelled by their smallest id. ``links (a, b)`` must contain each edge in both directions.
_COMPONENTS = """
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
components AS (SELECT a, min(b) AS smallest FROM reached GROUP BY a)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT one.row_no, one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.row_no != other.row_no AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
{_COMPONENTS},
degrees AS (SELECT DISTINCT a, count(*) AS n FROM links GROUP BY row_no, a)
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON components.a = vec_id LEFT JOIN degrees ON degrees.a = vec_id
"""

DOCUMENT_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(text=_FOLDED_TEXT)} AS words FROM documents)
),
members AS MATERIALIZED (SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
{_COMPONENTS}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM sets LEFT JOIN components ON a = doc_id
"""

REPEATED_PASSAGE_DIGESTS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS.format(text="text")} AS words FROM documents
),
places AS (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs),
remaining AS (
    SELECT row_no, place, word FROM judged
    QUALIFY bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) IS NOT TRUE
),
kept AS (SELECT row_no, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text FROM remaining GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""
