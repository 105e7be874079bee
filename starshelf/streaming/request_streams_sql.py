"""DuckDB reference query for the output of the request stream after all input is processed."""

from starshelf.plans.suggestions_sql import TOP_ITEMS

RESPONSES = f"""
SELECT request_id, user_no, if(user_id IS NULL, 'unknown_user', 'ok') AS status,
       coalesce(books, []) AS item_ids, coalesce(book_scores, []) AS scores
FROM (SELECT DISTINCT request_id, user_no FROM user_requests)
LEFT JOIN user_factors USING (user_no)
LEFT JOIN (
    SELECT user_no, list(item_id ORDER BY rank) AS books, list(score ORDER BY rank) AS book_scores
    FROM ({TOP_ITEMS}) GROUP BY user_no
) USING (user_no)"""
