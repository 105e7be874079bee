"""DuckDB reference queries for the recommendation jobs. They score every user-item pair, so suit small tables only."""

from starshelf.plans.line_files_sql import CATALOG

SCORE = "list_dot_product(CAST(user_factors.features AS DOUBLE[]), CAST(item_factors.features AS DOUBLE[]))"
_SCORES = f"SELECT user_no, item_id, {SCORE} AS score FROM user_factors, item_factors"


def _top_items_sql(scores_sql: str) -> str:
    return f"""
    SELECT user_no, CAST(row_number() OVER (PARTITION BY user_no ORDER BY score DESC, item_id) AS INT) AS rank,
           item_id, score
    FROM ({scores_sql}) QUALIFY rank <= 300"""


TOP_ITEMS = _top_items_sql(_SCORES)

TOP_ITEMS_OF_GUEST = f"""
SELECT rank, item_id, score, attrs FROM ({TOP_ITEMS}) LEFT JOIN ({CATALOG}) USING (item_id) WHERE user_no = 'guest'"""

TOP_UNREAD_ITEMS = _top_items_sql(
    f"""
SELECT * FROM ({_SCORES}) SEMI JOIN user_requests USING (user_no)
ANTI JOIN book_ratings USING (user_no, item_id) ANTI JOIN book_comments USING (user_no, item_id)"""
)

EXPLAINED_ITEMS = f"""
WITH suggested AS MATERIALIZED ({TOP_UNREAD_ITEMS}), vectors AS (
    SELECT item_id, CAST(features AS DOUBLE[]) AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM item_factors WHERE norm > 0
), loved AS (
    SELECT DISTINCT user_no, item_id AS because_id FROM book_ratings WHERE rating = 5
), reasons AS (
    SELECT user_no, rank, because_id, round(list_dot_product(a.v, b.v) / (a.norm * b.norm), 9) AS cosine
    FROM suggested JOIN vectors AS a USING (item_id)
    JOIN loved USING (user_no) JOIN vectors AS b ON b.item_id = because_id
    QUALIFY row_number() OVER (PARTITION BY user_no, rank ORDER BY cosine DESC, because_id) = 1
)
SELECT user_no, rank, item_id, because_id, cosine FROM suggested LEFT JOIN reasons USING (user_no, rank)"""

POPULAR_UNSEEN_ITEMS = """
WITH strangers AS (
    SELECT DISTINCT user_no FROM user_requests ANTI JOIN user_factors USING (user_no) WHERE user_no IS NOT NULL
), fans AS (
    SELECT item_id, count(DISTINCT user_no) AS n_fans FROM book_ratings
    WHERE rating = 5 AND item_id IS NOT NULL AND user_no IS NOT NULL GROUP BY item_id
)
SELECT user_no, CAST(row_number() OVER (PARTITION BY user_no ORDER BY n_fans DESC, item_id) AS INT) AS rank,
       item_id, n_fans
FROM (SELECT * FROM strangers, fans) ANTI JOIN book_ratings USING (user_no, item_id)
QUALIFY rank <= 300"""

TOP_USERS = f"""
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_no) AS INT) AS rank,
       user_no, score
FROM ({_SCORES}) ANTI JOIN book_ratings USING (user_no, item_id)
QUALIFY rank <= 300"""
