"""DuckDB reference queries for the conversion jobs."""

from starshelf.plans.classifiers_sql import (
    CLASSIFIED_COMMENTS,
    UNRATED_COMMENTS,
    predictions_sql,
)
from starshelf.plans.comment_terms_sql import LINE_KEYWORDS
from starshelf.plans.line_files_sql import (
    VALID_RATED_LINES,
    VALID_RATING_LINES,
    VALID_UNRATED_LINES,
)
from starshelf.plans.rating_tables_sql import DISTINCT_RATINGS
from starshelf.plans.sentiment_sql import sentiments_sql

_LINE_LABELS = (
    f"SELECT doc_id, CAST(stars = '5' AS INT) AS label FROM ({VALID_RATED_LINES})"
)

KEYWORD_RATINGS = f"""
WITH keywords AS MATERIALIZED ({LINE_KEYWORDS})
SELECT doc_id, user_no, item_id, matched_terms, rating
FROM ({predictions_sql(VALID_UNRATED_LINES, _LINE_LABELS)}) JOIN ({VALID_UNRATED_LINES}) USING (doc_id)"""

SENTIMENT_RATINGS = f"""
SELECT doc_id, user_no, item_id, sentiment, rating
FROM ({sentiments_sql(VALID_UNRATED_LINES)}) JOIN ({VALID_UNRATED_LINES}) USING (doc_id)"""

CONVERSION_TOTALS = f"SELECT count(*) AS n_converted, avg(rating) AS mean_rating FROM ({SENTIMENT_RATINGS})"

STORED_RATING_LINES = f"SELECT user_no || ',' || item_id || ',' || rating AS line_text FROM ({DISTINCT_RATINGS})"

AUGMENTED_RATINGS = f"""
SELECT 'explicit' AS origin, line_id AS source_id, user_no, item_id, rating FROM ({VALID_RATING_LINES})
UNION ALL
SELECT 'derived', doc_id, user_no, item_id, rating
FROM ({KEYWORD_RATINGS}) ANTI JOIN ({VALID_RATING_LINES}) USING (user_no, item_id)"""

NEAREST_RATINGS = f"""
SELECT doc_id, rating_id, rating, epoch_us(rated_at) - epoch_us(posted_at) AS gap_microseconds
FROM ({UNRATED_COMMENTS}) JOIN ({DISTINCT_RATINGS}) USING (user_no, item_id)
WHERE gap_microseconds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY abs(gap_microseconds), rating_id DESC) = 1"""

CONVERTER_AGREEMENT = f"""
SELECT by_keywords.rating AS nb_rating, by_sentiment.rating AS sentiment_rating, own.rating AS explicit_rating,
       count(*) AS n_comments
FROM ({sentiments_sql(UNRATED_COMMENTS)}) AS by_sentiment
LEFT JOIN ({CLASSIFIED_COMMENTS}) AS by_keywords USING (doc_id)
LEFT JOIN ({NEAREST_RATINGS}) AS own USING (doc_id)
GROUP BY ALL"""

FILE_SUMMARIES = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(rating) AS n_rejected, count(rating) AS n_converted,
       CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
FROM comment_lines LEFT JOIN ({SENTIMENT_RATINGS}) USING (doc_id)
WHERE kind = 'unrated' GROUP BY file_name"""
