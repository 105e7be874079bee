"""DuckDB reference queries for the vocabulary jobs."""

from starshelf.plans.comment_terms_sql import KEYWORDS, LINE_KEYWORDS, TERM_COUNTS
from starshelf.plans.line_files_sql import VALID_RATED_LINES, ACTIVE_VOCABULARY

_RANK_EXPR = "row_number() OVER (ORDER BY freq DESC, term)"
_LINE_TEXT_EXPR = "'(''' || term || ''', ' || freq || ')'"

KEYWORD_FREQUENCIES = f"""
SELECT term, count(*) AS freq
FROM ({KEYWORDS}) JOIN book_comments USING (doc_id) WHERE stars IS NOT NULL GROUP BY term"""

RANKED_VOCABULARY = (
    f"SELECT {_RANK_EXPR} AS rank, term, freq FROM ({KEYWORD_FREQUENCIES})"
)

CAPPED_VOCABULARY = f"SELECT CAST(rank AS INT) AS rank, term, freq FROM ({RANKED_VOCABULARY}) WHERE rank <= 1000"

CAPPED_TERM_POSITIONS = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_id FROM ({CAPPED_VOCABULARY})"""

ALL_TERM_POSITIONS = f"SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM ({KEYWORD_FREQUENCIES})"

VOCABULARY_FILE = (
    f"SELECT rank AS line_no, {_LINE_TEXT_EXPR} AS line_text FROM ({RANKED_VOCABULARY})"
)

VOCABULARY_FROM_LINES = f"""
SELECT {_RANK_EXPR} AS rank, term, freq, {_LINE_TEXT_EXPR} AS line_text
FROM (SELECT term, count(*) AS freq FROM ({LINE_KEYWORDS}) JOIN ({VALID_RATED_LINES}) USING (doc_id) GROUP BY term)"""

CURATED_VOCABULARY = f"""
SELECT CAST({_RANK_EXPR} AS INT) AS rank, term, freq, term_id IS NULL AS is_new
FROM ({KEYWORD_FREQUENCIES}) ANTI JOIN blocked_terms USING (term) LEFT JOIN ({ACTIVE_VOCABULARY}) USING (term)
QUALIFY rank <= 1000"""

KNOWN_KEYWORDS = f"SELECT doc_id, rank, term, term_id FROM ({KEYWORDS}) JOIN ({ACTIVE_VOCABULARY}) USING (term)"

OOV_KEYWORDS = f"""
SELECT term, count(stars) AS n_rated, count(*) - count(stars) AS n_unrated, min(doc_id) AS first_doc_id
FROM ({KEYWORDS}) JOIN book_comments USING (doc_id) ANTI JOIN ({ACTIVE_VOCABULARY}) USING (term)
GROUP BY term"""

SPARSE_VECTORS = f"""
WITH of_keywords AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS ids FROM ({KNOWN_KEYWORDS}) GROUP BY doc_id
), of_terms AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS ids, list(n ORDER BY term_id) AS ns
    FROM ({TERM_COUNTS}) JOIN ({ACTIVE_VOCABULARY}) USING (term) GROUP BY doc_id
)
SELECT doc_id, (SELECT CAST(count(*) AS INT) FROM ({ACTIVE_VOCABULARY})) AS n_features,
       coalesce(of_keywords.ids, []) AS keyword_ids, coalesce(of_terms.ids, []) AS term_ids, coalesce(ns, []) AS counts
FROM book_comments LEFT JOIN of_keywords USING (doc_id) LEFT JOIN of_terms USING (doc_id)"""

DISCRIMINATIVE_TERMS = f"""
WITH classes AS (
    SELECT count(*) FILTER (stars = '5') AS all_pos, count(*) FILTER (stars <> '5') AS all_neg FROM book_comments
), counts AS (
    SELECT term, count(*) FILTER (stars = '5') AS n_pos, count(*) FILTER (stars <> '5') AS n_neg
    FROM ({TERM_COUNTS}) JOIN book_comments USING (doc_id) GROUP BY term
), tested AS (
    SELECT term, n_pos, n_neg, CAST(n_pos * all_neg > n_neg * all_pos AS INT) AS label,
           (all_pos + all_neg) * pow(n_pos * (all_neg - n_neg) - n_neg * (all_pos - n_pos), 2)
               / (n_pos + n_neg) / (all_pos + all_neg - n_pos - n_neg) / all_pos / all_neg AS chi2
    FROM counts, classes WHERE n_pos + n_neg >= 5 AND n_pos * all_neg <> n_neg * all_pos
)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(chi2, 6) DESC, term) AS INT) AS rank,
       term, n_pos, n_neg, chi2
FROM tested QUALIFY rank <= 500"""
