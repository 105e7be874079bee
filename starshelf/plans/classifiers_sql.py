"""DuckDB reference queries for the classifier jobs."""

from starshelf.plans.comment_terms_sql import KEYWORDS
from starshelf.plans.line_files_sql import ACTIVE_VOCABULARY

LABELS = "SELECT doc_id, stars, CAST(stars = '5' AS INT) AS label FROM book_comments WHERE stars IS NOT NULL"
UNRATED_COMMENTS = "SELECT * FROM book_comments WHERE stars IS NULL"
WITH_KEYWORDS = f"WITH keywords AS MATERIALIZED ({KEYWORDS})"


def keyword_model(train_query: str, vocabulary: str = ACTIVE_VOCABULARY) -> str:
    """Build the term table query for ``doc_id, label`` training rows. Requires a relation named ``keywords``."""
    return f"""
    SELECT term, n0, n1, ln((n0 + 1) / (sum(n0) OVER () + 2)) AS log_p0, ln((n1 + 1) / (sum(n1) OVER () + 2)) AS log_p1
    FROM (
        SELECT term, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1
        FROM ({vocabulary}) LEFT JOIN (SELECT term, label FROM keywords JOIN ({train_query}) USING (doc_id)) USING (term)
        GROUP BY term
    )"""


def predictions_sql(
    test_query: str,
    train_query: str,
    vocabulary: str = ACTIVE_VOCABULARY,
    test_keywords: str = "keywords",
) -> str:
    """Build a query that classifies the comments in ``test_query`` with the model from :func:`keyword_model`."""
    return f"""
    SELECT doc_id, matched_terms,
           CASE WHEN prior NOT IN (0, 1) THEN round(ln(prior / (1 - prior)) + evidence, 9) END AS log_odds,
           CAST(coalesce(log_odds > 1e-9, prior = 1) AS INT) AS label, 1 + 4 * label AS rating
    FROM (
        SELECT doc_id, CAST(count(log_p1) AS INT) AS matched_terms, coalesce(sum(log_p1 - log_p0), 0) AS evidence
        FROM ({test_query}) LEFT JOIN {test_keywords} USING (doc_id)
        LEFT JOIN ({keyword_model(train_query, vocabulary)}) USING (term)
        GROUP BY doc_id
    ), (SELECT avg(label) AS prior FROM ({train_query}))
    WHERE prior IS NOT NULL"""


def _holdout_condition(fold: int) -> str:
    return f"(doc_id % 5 + 5) % 5 = {fold}"


def _fold_predictions_sql(fold: int, vocabulary: str = ACTIVE_VOCABULARY) -> str:
    predictions_query = predictions_sql(
        f"{LABELS} AND {_holdout_condition(fold)}",
        f"{LABELS} AND NOT {_holdout_condition(fold)}",
        vocabulary,
    )
    return f"""
    SELECT {fold} AS fold, matched_terms, label = 1 AS said, stars = '5' AS truth
    FROM ({predictions_query}) JOIN book_comments USING (doc_id)"""


def _cap_metrics_sql(cap: int) -> str:
    vocabulary = f"""
    SELECT term FROM keywords JOIN ({LABELS} AND NOT {_holdout_condition(0)}) USING (doc_id)
    GROUP BY term ORDER BY count(*) DESC, term LIMIT {cap}"""
    return f"""
    SELECT {cap} AS cap, (SELECT CAST(count(*) AS INT) FROM ({vocabulary})) AS n_terms, count(*) AS n_test,
           count(*) FILTER (matched_terms > 0) AS n_covered, count(*) FILTER (said = truth) AS n_correct
    FROM ({_fold_predictions_sql(0, vocabulary)})"""


def _with_pseudo_labels_sql(predictions_table: str) -> str:
    return f"SELECT doc_id, label FROM ({LABELS}) UNION ALL SELECT doc_id, label FROM {predictions_table} WHERE abs(log_odds) > 2"


CLASS_PRIOR = f"""
SELECT count(*) AS n_comments, count(*) FILTER (label = 1) AS n_positive, avg(label) AS prior FROM ({LABELS})"""

CLASS_TERM_COUNTS = f"""
{WITH_KEYWORDS} SELECT term, n0, n1, n0 + 1 AS smoothed_n0, n1 + 1 AS smoothed_n1 FROM ({keyword_model(LABELS)})"""

CLASS_TOTALS = f"""
SELECT CAST(coalesce(sum(n0), 0) + 2 AS BIGINT) AS smoothed_total0,
       CAST(coalesce(sum(n1), 0) + 2 AS BIGINT) AS smoothed_total1
FROM ({CLASS_TERM_COUNTS})"""

KEYWORD_MODEL = f"""
{WITH_KEYWORDS}
SELECT model.*, prior FROM ({keyword_model(LABELS)}) AS model, ({CLASS_PRIOR}) WHERE prior IS NOT NULL"""

CLASSIFIED_COMMENTS = f"{WITH_KEYWORDS} {predictions_sql(UNRATED_COMMENTS, LABELS)}"

STARS_PER_CLASS = f"SELECT label, rating, count(*) AS n_comments FROM ({CLASSIFIED_COMMENTS}) GROUP BY ALL"

FOLD_METRICS = f"""
{WITH_KEYWORDS}
SELECT fold, count(*) FILTER (said AND truth) AS tp, count(*) FILTER (said AND NOT truth) AS fp,
       count(*) FILTER (NOT said AND NOT truth) AS tn, count(*) FILTER (NOT said AND truth) AS fn,
       (tp + tn) / count(*) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM ({" UNION ALL ".join(map(_fold_predictions_sql, range(5)))})
GROUP BY fold"""

CAP_METRICS = f"""
{WITH_KEYWORDS}
SELECT *, n_correct / nullif(n_test, 0) AS accuracy
FROM ({" UNION ALL ".join(map(_cap_metrics_sql, (100, 300, 1000, 3000, 10000)))})
WHERE EXISTS ({LABELS} AND NOT {_holdout_condition(0)})"""

SELF_TRAINED_RATINGS = f"""
{WITH_KEYWORDS},
pass1 AS MATERIALIZED ({predictions_sql(UNRATED_COMMENTS, LABELS)}),
pass2 AS MATERIALIZED ({predictions_sql(UNRATED_COMMENTS, _with_pseudo_labels_sql("pass1"))}),
pass3 AS MATERIALIZED ({predictions_sql(UNRATED_COMMENTS, _with_pseudo_labels_sql("pass2"))})
SELECT doc_id, abs(pass3.log_odds) > 2 AS adopted, last_pass.log_odds, last_pass.rating
FROM ({predictions_sql(UNRATED_COMMENTS, _with_pseudo_labels_sql("pass3"))}) AS last_pass JOIN pass3 USING (doc_id)
WHERE last_pass.log_odds IS NOT NULL"""
