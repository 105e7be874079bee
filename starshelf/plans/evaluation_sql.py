"""DuckDB reference queries for the evaluation jobs."""

from starshelf.plans.line_files_sql import VALID_RATING_LINES
from starshelf.plans.rating_tables_sql import COMPLETE_RATINGS, DISTINCT_RATINGS
from starshelf.plans.suggestions_sql import SCORE, TOP_ITEMS


def with_predictions_sql(query: str) -> str:
    """Return SQL that adds ``user_id`` and ``prediction`` to ``query``; unknown users or items get a null prediction."""
    return f"""
    SELECT given.*, user_id, {SCORE} AS prediction
    FROM ({query}) AS given LEFT JOIN user_factors USING (user_no) LEFT JOIN item_factors USING (item_id)"""


RATED_PAIRS = f"SELECT DISTINCT user_no, item_id FROM ({VALID_RATING_LINES})"

PAIR_PREDICTIONS = (
    f"SELECT * FROM ({with_predictions_sql(RATED_PAIRS)}) WHERE prediction IS NOT NULL"
)

RATING_PREDICTIONS = f"""
SELECT rating_id, user_no, user_id, item_id, rating, prediction
FROM ({with_predictions_sql(DISTINCT_RATINGS)}) WHERE prediction IS NOT NULL"""

STORED_RATINGS_ERROR = f"""
SELECT count(*) AS n_scored, avg(pow(rating - prediction, 2)) AS mse FROM ({RATING_PREDICTIONS})"""

RATING_LINES_ERROR = f"""
SELECT count(*) AS n_ratings, count(prediction) AS n_scored,
       count(DISTINCT (user_no, item_id)) FILTER (prediction IS NOT NULL) AS n_pairs,
       avg(pow(rating - prediction, 2)) AS mse,
       (SELECT avg(pow(rating - prediction, 2))
        FROM ({with_predictions_sql(VALID_RATING_LINES)})
        JOIN (SELECT user_no, item_id FROM ({VALID_RATING_LINES})) USING (user_no, item_id)) AS mse_pair_weighted
FROM ({with_predictions_sql(VALID_RATING_LINES)})"""

ERROR_BY_ACTIVITY = f"""
SELECT user_band, item_band, count(*) AS n_ratings, count(prediction) AS n_scored,
       avg(rating - prediction) AS mean_error, avg(pow(rating - prediction, 2)) AS mse
FROM (
    SELECT rating, prediction,
           CAST(pow(10, floor(log10(count(*) OVER (PARTITION BY user_no) + 0.5))) AS BIGINT) AS user_band,
           CAST(pow(10, floor(log10(count(*) OVER (PARTITION BY item_id) + 0.5))) AS BIGINT) AS item_band
    FROM ({with_predictions_sql(COMPLETE_RATINGS)})
)
GROUP BY ALL"""

RANKING_METRICS = f"""
WITH cutoffs(k) AS (VALUES (10), (100), (300)), relevant AS (
    SELECT DISTINCT user_no, item_id FROM ({COMPLETE_RATINGS}) SEMI JOIN user_factors USING (user_no)
    WHERE rating = 5 AND rated_at >= TIMESTAMP '2024-09-01'
), per_user AS (
    SELECT k, user_no, count(*) AS n_relevant, count(*) FILTER (rank <= k) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM (SELECT * FROM relevant LEFT JOIN ({TOP_ITEMS}) USING (user_no, item_id)), cutoffs GROUP BY k, user_no
)
SELECT k, count(user_no) AS n_users, avg(hits / k) AS mean_precision, avg(hits / n_relevant) AS mean_recall,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(k, n_relevant))])) AS mean_ndcg,
       avg(CAST(hits > 0 AS INT)) AS hit_rate
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k"""

ITEM_EXPOSURE = f"""
SELECT item_id, count(rank) AS n_lists, count(*) FILTER (rank <= 10) AS n_top10, avg(rank) AS mean_rank,
       coalesce(any_value(readers), 0) AS n_readers
FROM item_factors LEFT JOIN ({TOP_ITEMS}) USING (item_id)
LEFT JOIN (SELECT item_id, count(DISTINCT user_no) AS readers FROM ({COMPLETE_RATINGS}) GROUP BY item_id)
    USING (item_id)
GROUP BY item_id"""
