"""DuckDB reference queries for the sentiment jobs."""

from starshelf.plans.classifiers_sql import CLASS_PRIOR, UNRATED_COMMENTS
from starshelf.plans.comment_terms_sql import STORED_COMMENTS, term_counts_sql
from starshelf.plans.line_files_sql import VALID_RATED_LINES

_PRETRAINED_COUNTS = "SELECT * FROM sentiment_terms"
_PRETRAINED_PRIOR = """
SELECT coalesce(sum(pos_count) / nullif(sum(pos_count) + sum(neg_count), 0), 0.5) AS prior FROM sentiment_terms"""


def _log_probabilities_sql(counts: str) -> str:
    return f"""
    SELECT term, ln((neg_count + 1) / (sum(neg_count) OVER () + 2)) AS log_p0,
           ln((pos_count + 1) / (sum(pos_count) OVER () + 2)) AS log_p1
    FROM ({counts})"""


def _class_counts_sql(comments: str) -> str:
    return f"""
    SELECT term, CAST(sum(if(stars = '5', 0, n)) AS BIGINT) AS neg_count,
           CAST(sum(if(stars = '5', n, 0)) AS BIGINT) AS pos_count
    FROM ({term_counts_sql(comments)}) JOIN ({comments}) USING (doc_id) WHERE stars IS NOT NULL GROUP BY term"""


def sentiments_sql(
    comments: str, counts: str = _PRETRAINED_COUNTS, prior: str = _PRETRAINED_PRIOR
) -> str:
    return f"""
    SELECT doc_id,
           CASE WHEN prior IN (0, 1) THEN prior
                ELSE round(1 / (1 + exp(least(ln(1 - prior) - ln(prior) - evidence, 700))), 9) END AS sentiment,
           CASE WHEN sentiment <= 0.2 THEN 1 WHEN sentiment <= 0.4 THEN 2 WHEN sentiment <= 0.6 THEN 3
                WHEN sentiment <= 0.8 THEN 4 ELSE 5 END AS rating
    FROM (
        SELECT doc_id, coalesce(sum(n * (log_p1 - log_p0)), 0) AS evidence
        FROM ({comments}) LEFT JOIN ({term_counts_sql(comments)}) USING (doc_id)
        LEFT JOIN ({_log_probabilities_sql(counts)}) USING (term)
        GROUP BY doc_id
    ), ({prior})
    WHERE prior IS NOT NULL"""


PRETRAINED_MODEL = f"SELECT * FROM ({_log_probabilities_sql(_PRETRAINED_COUNTS)}), ({_PRETRAINED_PRIOR})"

PRETRAINED_SENTIMENTS = sentiments_sql(STORED_COMMENTS)

LEARNED_SENTIMENTS = sentiments_sql(
    UNRATED_COMMENTS, _class_counts_sql(STORED_COMMENTS), CLASS_PRIOR
)

CALIBRATED_BOUNDS = f"""
WITH scored AS (
    SELECT try_cast(stars AS INT) AS level, sentiment, rating, row_number() OVER (ORDER BY sentiment) AS place,
           rank() OVER (ORDER BY sentiment) + (count(*) OVER (PARTITION BY sentiment) - 1) / 2 AS mid_rank
    FROM ({PRETRAINED_SENTIMENTS}) JOIN book_comments USING (doc_id) WHERE stars IN ('1', '2', '3', '4', '5')
), cuts AS (
    SELECT k, count(*) FILTER (level <= k) AS n_low, count(*) FILTER (level > k) AS n_high,
           count(*) FILTER (rating <= k) AS n_bucketed_low, sum(mid_rank) FILTER (level > k) AS rank_sum
    FROM (VALUES (1), (2), (3), (4)) AS levels(k) LEFT JOIN scored ON true GROUP BY k
)
SELECT k, n_low, n_high, n_bucketed_low, sentiment AS upper_bound,
       (rank_sum - n_high * (n_high + 1) / 2) / nullif(n_low * n_high, 0) AS auc
FROM cuts LEFT JOIN scored ON place = n_low"""

UPDATED_COUNTS = f"""
SELECT term, coalesce(stored.neg_count, 0) + coalesce(added.neg_count, 0) AS neg_count,
       coalesce(stored.pos_count, 0) + coalesce(added.pos_count, 0) AS pos_count,
       CASE WHEN stored.term IS NULL THEN 'inserted'
            WHEN added.term IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
FROM sentiment_terms AS stored FULL JOIN ({_class_counts_sql(VALID_RATED_LINES)}) AS added USING (term)"""
