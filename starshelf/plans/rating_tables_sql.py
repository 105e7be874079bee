"""DuckDB reference queries for the rating table jobs."""

from starshelf.plans.line_files_sql import CATALOG, VALID_RATING_LINES

COMPLETE_RATINGS = "SELECT * FROM book_ratings WHERE user_no IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
DISTINCT_RATINGS = f"SELECT DISTINCT * FROM ({COMPLETE_RATINGS})"

USER_KEYS = f"SELECT line_id, user_no FROM ({VALID_RATING_LINES})"

USER_DICTIONARY = """
SELECT user_no, row_number() OVER (ORDER BY user_no) - 1 AS user_id
FROM book_ratings WHERE user_no IS NOT NULL GROUP BY user_no"""

RATINGS_OF_KNOWN_USERS = f"""
SELECT line_id, user_id, user_no, item_id, rating FROM ({VALID_RATING_LINES}) JOIN user_factors USING (user_no)"""

ENCODED_RATINGS = f"SELECT * EXCLUDE (user_no) FROM ({RATINGS_OF_KNOWN_USERS})"

PREPARED_RATINGS = f"""
SELECT line_id, user_no, dense_rank() OVER (ORDER BY user_no) - 1 AS user_id, item_id, rating
FROM ({VALID_RATING_LINES})"""

EXTENDED_DICTIONARY = f"""
SELECT user_no, user_id, false AS is_new FROM user_factors
UNION ALL
SELECT user_no, (SELECT coalesce(max(user_id), -1) FROM user_factors) + row_number() OVER (ORDER BY user_no), true
FROM (SELECT user_no FROM book_ratings UNION SELECT user_no FROM ({VALID_RATING_LINES}))
ANTI JOIN user_factors USING (user_no)
WHERE user_no IS NOT NULL"""

MERGED_RATINGS = f"""
WITH stored AS (
    SELECT user_no, item_id, rating AS previous_rating FROM ({COMPLETE_RATINGS})
    QUALIFY row_number() OVER (PARTITION BY user_no, item_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1
), delivered AS (
    SELECT user_no, item_id, arg_max(rating, line_id) AS new_rating FROM ({VALID_RATING_LINES}) GROUP BY ALL
)
SELECT user_no, item_id, coalesce(new_rating, previous_rating) AS rating, previous_rating,
       CASE WHEN previous_rating IS NULL THEN 'inserted' WHEN new_rating <> previous_rating THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN delivered USING (user_no, item_id)"""

RATING_AUDIT_FINDINGS = f"""
WITH once AS (SELECT DISTINCT * FROM book_ratings)
SELECT 'rows' AS finding, count(*) AS n FROM book_ratings
UNION ALL SELECT 'redelivered', count(*) - count(DISTINCT rating_id) FROM book_ratings
UNION ALL SELECT 'null_user', count(*) FROM once WHERE user_no IS NULL
UNION ALL SELECT 'null_item', count(*) FROM once WHERE item_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM once WHERE rating IS NULL
UNION ALL SELECT 'out_of_range', count(*) FROM once WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'rerated', count(*) - count(DISTINCT (user_no, item_id)) FROM once
          WHERE user_no IS NOT NULL AND item_id IS NOT NULL
UNION ALL SELECT 'item_not_in_catalog', count(item_id) FROM once ANTI JOIN ({CATALOG}) USING (item_id)
UNION ALL SELECT 'item_not_in_model', count(item_id) FROM once ANTI JOIN item_factors USING (item_id)
UNION ALL SELECT 'user_not_in_model', count(user_no) FROM once ANTI JOIN user_factors USING (user_no)"""
