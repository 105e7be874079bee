"""DuckDB reference queries for the expected output of the comment streams once all input is processed."""

from starshelf.plans.classifiers_sql import LABELS, WITH_KEYWORDS, predictions_sql
from starshelf.plans.comment_terms_sql import STORED_COMMENTS, keywords_sql
from starshelf.plans.conversion_sql import NEAREST_RATINGS
from starshelf.plans.line_files_sql import VALID_RATED_LINES, VALID_UNRATED_LINES
from starshelf.plans.sentiment_sql import PRETRAINED_SENTIMENTS

FROZEN_MODEL_RATINGS = f"""
{WITH_KEYWORDS}, line_keywords AS ({keywords_sql(VALID_UNRATED_LINES, STORED_COMMENTS)})
SELECT doc_id, user_no, item_id, matched_terms, rating
FROM ({predictions_sql(VALID_UNRATED_LINES, LABELS, test_keywords="line_keywords")})
JOIN ({VALID_UNRATED_LINES}) USING (doc_id)"""

CLASS_KEYWORD_COUNTS = f"""
SELECT term, count(*) FILTER (stars = '5') AS n_pos, count(*) FILTER (stars <> '5') AS n_neg, count(*) AS freq
FROM ({keywords_sql(VALID_RATED_LINES, STORED_COMMENTS)}) JOIN ({VALID_RATED_LINES}) USING (doc_id)
GROUP BY term"""

WEEKLY_SENTIMENTS = f"""
SELECT item_id, CAST(date_trunc('week', posted_at) AS DATE) AS week_start, count(*) AS n_comments,
       avg(sentiment) AS mean_sentiment, count(*) FILTER (sentiment <= 0.2) AS n_harsh
FROM book_comments JOIN ({PRETRAINED_SENTIMENTS}) USING (doc_id)
WHERE item_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL"""

MATCHED_RATINGS = f"""
SELECT doc_id, rating_id, rating, gap_microseconds // 1000000 AS gap_seconds
FROM ({NEAREST_RATINGS}) WHERE abs(gap_microseconds) <= epoch_us(INTERVAL 168 HOURS)"""
