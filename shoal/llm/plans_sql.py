"""Brute-force DuckDB implementations of the corpus plans that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Connected components. Requires ``nodes`` (id) and ``links`` (id, other), with each edge in both directions.
_COMPONENTS_CTE = """
    reach(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
    components AS (SELECT id, min(other) AS component_id, id = component_id AS kept FROM reach GROUP BY id)"""

EXACT_COPY_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_SQL})"""

NEAR_COPY_GROUPS = rf"""
    WITH RECURSIVE
    nodes AS (
        SELECT id, list_distinct(list_transform(range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
                                                lambda i: array_to_string(words[i:i + 2], ' '))) AS shingles
        FROM (SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
    entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
    links AS (
        SELECT a.id, b.id AS other FROM entries a JOIN entries b USING (shingle)
        GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, kept FROM nodes JOIN components USING (id)"""

NEAR_VECTOR_GROUPS = f"""
    WITH RECURSIVE
    nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
          AND list_filter(vector, lambda x: x <> 0) <> []),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, count(other) AS n_links, component_id, kept
    FROM components LEFT JOIN links USING (id) GROUP BY ALL"""
