"""DuckDB reference queries for the corpus jobs expressible in SQL. They compare all pairs, so keep the tables small."""


def _connected_components_sql(nodes: str, key: str) -> str:
    return f"""
    reach(node, root) USING KEY (node) AS (
        SELECT {key}, {key} FROM {nodes}
        UNION ALL
        SELECT links.b, min(reach.root) FROM reach JOIN links ON links.a = reach.node
        JOIN recurring.reach known ON known.node = links.b WHERE reach.root < known.root GROUP BY links.b)"""


NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
    {_connected_components_sql("documents", "doc_id")}
SELECT node AS doc_id, coalesce(n, 0) AS n_shingles, root AS component_id, node = root AS kept
FROM reach LEFT JOIN sizes ON doc_id = node"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS MATERIALIZED (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
        WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
    {_connected_components_sql("embeddings", "vec_id")}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, root AS component_id, node = root AS kept
FROM reach"""
