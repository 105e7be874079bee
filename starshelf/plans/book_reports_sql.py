"""DuckDB reference queries for the book and tag reports."""

from starshelf.plans.comment_terms_sql import TOP_KEYWORDS_PER_ITEM
from starshelf.plans.line_files_sql import CATALOG, VALID_RATING_LINES
from starshelf.plans.rating_tables_sql import COMPLETE_RATINGS, DISTINCT_RATINGS
from starshelf.plans.sentiment_sql import PRETRAINED_SENTIMENTS

BOOK_TAGS = f"SELECT item_id, unnest(tags) AS tag FROM ({CATALOG})"

ENRICHED_RATINGS = f"""
SELECT line_id, user_no, item_id, rating, title, tags
FROM ({VALID_RATING_LINES}) LEFT JOIN ({CATALOG}) USING (item_id)"""

RATING_SUMMARIES = f"""
SELECT item_id, title, tags, count(rating) AS n_ratings, count(DISTINCT user_no) AS n_users, avg(rating) AS mean_rating,
       [{", ".join(f"count(*) FILTER (rating = {stars})" for stars in range(1, 6))}] AS star_counts
FROM ({CATALOG}) FULL JOIN ({DISTINCT_RATINGS}) USING (item_id)
GROUP BY item_id, title, tags"""

COMMENT_PROFILES = f"""
SELECT item_id, count(*) AS n_comments, count(DISTINCT user_no) AS n_users, avg(sentiment) AS mean_sentiment,
       coalesce(any_value(terms), []) AS top_keywords
FROM book_comments JOIN ({PRETRAINED_SENTIMENTS}) USING (doc_id)
LEFT JOIN (SELECT item_id, list(term ORDER BY place) AS terms FROM ({TOP_KEYWORDS_PER_ITEM}) GROUP BY item_id)
    USING (item_id)
WHERE item_id IS NOT NULL GROUP BY item_id"""

TAG_RANKINGS = f"""
SELECT tag,
       CAST(row_number() OVER (PARTITION BY tag ORDER BY mean_rating DESC, n_ratings DESC, item_id) AS INT) AS rank,
       item_id, title, n_ratings, mean_rating
FROM ({RATING_SUMMARIES}) JOIN ({BOOK_TAGS}) USING (item_id)
WHERE n_ratings >= 5 QUALIFY rank <= 10"""

FAVOURITE_TAGS = f"""
WITH loved AS (
    SELECT user_no, item_id, count(*) OVER (PARTITION BY user_no) AS n_loved
    FROM ({COMPLETE_RATINGS}) WHERE rating = 5 GROUP BY user_no, item_id
)
SELECT user_no, CAST(row_number() OVER (PARTITION BY user_no ORDER BY count(*) DESC, tag) AS INT) AS rank,
       tag, count(*) AS n_books, count(*) / n_loved AS share
FROM loved JOIN ({BOOK_TAGS}) USING (item_id)
GROUP BY user_no, tag, n_loved QUALIFY rank <= 5"""

EXACT_TAG_READERS = f"""
SELECT tag, period, count(DISTINCT user_no) AS n_readers
FROM (
    SELECT tag, user_no, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period
    FROM book_ratings JOIN ({BOOK_TAGS}) USING (item_id) WHERE user_no IS NOT NULL AND rated_at IS NOT NULL
)
GROUP BY ALL"""
