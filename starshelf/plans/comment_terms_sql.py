"""DuckDB reference queries for the term and keyword jobs."""

from starshelf.plans.line_files_sql import VALID_COMMENT_LINES, VALID_RATED_LINES

STORED_COMMENTS = "SELECT * FROM book_comments"


def term_counts_sql(comments_query: str) -> str:
    return rf"""
    WITH bodies AS (SELECT doc_id, lower(body) AS body FROM ({comments_query}))
    SELECT doc_id, term, count(*) AS n
    FROM (
        SELECT doc_id, unnest([chars[i] || chars[i + 1] FOR i IN range(1, len(chars))]) AS term
        FROM (SELECT doc_id, string_split(unnest(regexp_extract_all(body, '\p{{Han}}+')), '') AS chars FROM bodies)
        UNION ALL
        SELECT doc_id, unnest(regexp_extract_all(regexp_replace(body, '\p{{Han}}', ' ', 'g'), '[\pL\pN]{{2,}}'))
        FROM bodies
    )
    GROUP BY ALL"""


def keywords_sql(comments_query: str, corpus_query: str) -> str:
    """Build a query for the TF-IDF keywords of ``comments_query``, with IDF weights fitted on ``corpus_query``."""
    return f"""
    SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) AS INT) AS rank,
           term, weight
    FROM (
        SELECT doc_id, term, n * ln(((SELECT count(*) FROM ({corpus_query})) + 1) / (coalesce(df, 0) + 1)) AS weight
        FROM ({term_counts_sql(comments_query)})
        LEFT JOIN (SELECT term, count(*) AS df FROM ({term_counts_sql(corpus_query)}) GROUP BY term) USING (term)
    )
    QUALIFY rank <= 10"""


TERM_COUNTS = term_counts_sql(STORED_COMMENTS)
KEYWORDS = keywords_sql(STORED_COMMENTS, STORED_COMMENTS)
LINE_KEYWORDS = keywords_sql(VALID_COMMENT_LINES, VALID_COMMENT_LINES)

TERM_WEIGHTS = f"""
SELECT term, count(*) AS df, ln(((SELECT count(*) FROM book_comments) + 1) / (count(*) + 1)) AS idf
FROM ({TERM_COUNTS}) GROUP BY term"""

LABELLED_KEYWORDS = f"""
SELECT doc_id, CAST(stars = '5' AS INT) AS label, coalesce(terms, []) AS keywords
FROM ({VALID_RATED_LINES})
LEFT JOIN (SELECT doc_id, list(term ORDER BY rank) AS terms FROM ({LINE_KEYWORDS}) GROUP BY doc_id) USING (doc_id)"""

TOP_KEYWORDS_PER_ITEM = f"""
SELECT item_id, term, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, term) AS place
FROM ({KEYWORDS}) JOIN book_comments USING (doc_id)
GROUP BY item_id, term QUALIFY place <= 10"""
