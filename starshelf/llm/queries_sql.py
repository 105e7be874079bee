"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

_LOWERCASED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
WITH digests AS (SELECT doc_id, sha256({_LOWERCASED_TEXT_SQL}) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all({_LOWERCASED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, shingle FROM (
        SELECT node, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
        FROM words WHERE len(words) > 0
    )
), sizes AS MATERIALIZED (
    SELECT node, doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (node) GROUP BY node, doc_id
), common AS (
    SELECT a.node AS here, b.node AS there, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node GROUP BY a.node, b.node
), links AS MATERIALIZED (
    SELECT here, there FROM common JOIN sizes a ON a.node = here JOIN sizes b ON b.node = there
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached(node, doc_id) AS (
    SELECT node, doc_id FROM sizes
    UNION
    SELECT there, doc_id FROM reached JOIN links ON here = node
)
SELECT sizes.doc_id, n AS n_shingles, min(reached.doc_id) AS component_id
FROM sizes JOIN reached USING (node) GROUP BY node, sizes.doc_id, n
"""

ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha1,
           row_number() OVER copies > 1 AS revisit, first_value(page_id) OVER copies AS first_id
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(sha1, i // 4 * 5 + 1, 5))::BIGINT >> 15 - i % 4 * 5) % 32
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN first_id END AS refers_to
FROM captures
"""
