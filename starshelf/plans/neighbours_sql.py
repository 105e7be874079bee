"""DuckDB reference queries for the neighbour jobs, using all-pairs comparisons that only suit small tables."""

from starshelf.plans.comment_terms_sql import TOP_KEYWORDS_PER_ITEM
from starshelf.plans.line_files_sql import CATALOG
from starshelf.plans.rating_tables_sql import COMPLETE_RATINGS


def _jaccard_neighbours_sql(item_tokens: str, min_shared: int, count_type: str) -> str:
    return f"""
    WITH members AS MATERIALIZED (SELECT item_id, token, count(*) OVER (PARTITION BY item_id) AS size FROM ({item_tokens}))
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, other_id) AS INT) AS rank,
           other_id, CAST(n_shared AS {count_type}) AS n_shared, jaccard
    FROM (
        SELECT one.item_id, other.item_id AS other_id, count(*) AS n_shared,
               n_shared / (any_value(one.size + other.size) - n_shared) AS jaccard
        FROM members AS one JOIN members AS other ON one.token = other.token AND one.item_id <> other.item_id
        GROUP BY one.item_id, other.item_id HAVING n_shared >= {min_shared}
    )
    QUALIFY rank <= 10"""


NEAREST_BY_VECTOR = """
WITH vectors AS (
    SELECT item_id, CAST(features AS DOUBLE[]) AS v
    FROM item_factors WHERE list_min(features) < 0 OR list_max(features) > 0
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, other_id) AS INT) AS rank,
       other_id, cosine
FROM (
    SELECT one.item_id, other.item_id AS other_id, round(list_cosine_similarity(one.v, other.v), 9) AS cosine
    FROM vectors AS one JOIN vectors AS other ON one.item_id <> other.item_id
)
QUALIFY rank <= 10"""

NEAREST_BY_READERS = _jaccard_neighbours_sql(
    f"SELECT DISTINCT item_id, user_no AS token FROM ({COMPLETE_RATINGS})", 2, "BIGINT"
)

NEAREST_BY_CONTENT = _jaccard_neighbours_sql(
    f"""
    SELECT item_id, unnest(tags) AS token FROM ({CATALOG})
    UNION SELECT item_id, term FROM ({TOP_KEYWORDS_PER_ITEM}) SEMI JOIN ({CATALOG}) USING (item_id)""",
    1,
    "INT",
)
