"""DuckDB reference queries for the output of the rating streams after all input is processed."""

from starshelf.plans.conversion_sql import SENTIMENT_RATINGS
from starshelf.plans.evaluation_sql import with_predictions_sql
from starshelf.plans.line_files_sql import VALID_RATING_LINES
from starshelf.plans.rating_tables_sql import DISTINCT_RATINGS

_DATED_RATINGS = f"SELECT *, CAST(rated_at AS DATE) AS rated_on FROM ({DISTINCT_RATINGS}) WHERE rated_at IS NOT NULL"

CURRENT_RATINGS = f"""
SELECT user_no, item_id, rating, line_id, count(*) OVER (PARTITION BY user_no, item_id) AS n_lines
FROM ({VALID_RATING_LINES})
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_no, item_id)"""

CURRENT_TRAINING_RATINGS = f"""
SELECT * FROM (
    SELECT user_no, item_id, rating, 'explicit' AS origin, line_id AS source_id FROM ({VALID_RATING_LINES})
    UNION ALL
    SELECT user_no, item_id, rating, 'derived', doc_id FROM ({SENTIMENT_RATINGS})
)
QUALIFY row_number() OVER (PARTITION BY user_no, item_id ORDER BY origin = 'derived', source_id DESC) = 1"""

DAILY_ERRORS = f"""
SELECT rated_on, count(*) AS n_ratings, count(prediction) AS n_scored, avg(pow(rating - prediction, 2)) AS mse
FROM ({with_predictions_sql(_DATED_RATINGS)}) GROUP BY rated_on"""

TRENDING_ITEMS = f"""
SELECT chart_date, CAST(row_number() OVER (PARTITION BY chart_date ORDER BY count(*) DESC, item_id) AS INT) AS rank,
       item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT rated_on + CAST(unnest(range(7)) AS INT) AS chart_date, item_id, rating FROM ({_DATED_RATINGS}))
GROUP BY chart_date, item_id QUALIFY rank <= 10"""
