"""DuckDB reference queries for the line file jobs."""

WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]"


def _parse_integer_sql(field: str, sql_type: str) -> str:
    return rf"""try_cast(nullif(regexp_extract({field}, '^[ \t]*([+-]?[0-9]+)[ \t]*$', 1), '') AS {sql_type})"""


def _null_unless_ok_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN status = 'ok' THEN {column} END AS {column}" for column in columns
    )


PARSED_RATING_LINES = f"""
SELECT line_id, status, {_null_unless_ok_sql("user_no", "item_id", "rating")}
FROM (
    SELECT line_id, f[1] AS user_no, {_parse_integer_sql("f[2]", "BIGINT")} AS item_id, {_parse_integer_sql("f[3]", "INT")} AS rating,
           CASE WHEN len(f) < 3 THEN 'short' WHEN item_id IS NULL THEN 'bad_item'
                WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
    FROM (SELECT line_id, string_split(line_text, ',') AS f FROM rating_lines)
)"""

PARSED_RATED_LINES = f"""
SELECT doc_id, status, {_null_unless_ok_sql("user_no", "item_id", "stars", "body")}
FROM (
    SELECT doc_id, f[1] AS user_no, {_parse_integer_sql("f[2]", "BIGINT")} AS item_id, f[3] AS stars, f[4] AS body,
           CASE WHEN len(f) < 4 THEN 'short' ELSE 'ok' END AS status
    FROM (
        SELECT doc_id, string_split(regexp_replace(line_text, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '##*##') AS f
        FROM comment_lines WHERE kind = 'rated'
    )
)"""

PARSED_UNRATED_LINES = f"""
SELECT doc_id, status, {_null_unless_ok_sql("user_no", "item_id", "body")}
FROM (
    SELECT doc_id, f[1] AS user_no, {_parse_integer_sql("f[2]", "BIGINT")} AS item_id, f[3] AS body,
           CASE WHEN len(f) < 3 THEN 'short' WHEN item_id IS NULL THEN 'bad_item' ELSE 'ok' END AS status
    FROM (SELECT doc_id, string_split(line_text, '##*##') AS f FROM comment_lines WHERE kind = 'unrated')
)"""

VALID_RATING_LINES = (
    f"SELECT * EXCLUDE (status) FROM ({PARSED_RATING_LINES}) WHERE status = 'ok'"
)
VALID_RATED_LINES = (
    f"SELECT * EXCLUDE (status) FROM ({PARSED_RATED_LINES}) WHERE status = 'ok'"
)
VALID_UNRATED_LINES = (
    f"SELECT * EXCLUDE (status) FROM ({PARSED_UNRATED_LINES}) WHERE status = 'ok'"
)
VALID_COMMENT_LINES = f"{VALID_RATED_LINES} UNION ALL BY NAME {VALID_UNRATED_LINES}"

CATALOG = f"""
SELECT item_id, n_lines, attrs, attrs[1] AS title,
       list_sort(list_distinct([trim(tag, ' ') FOR tag IN attrs[2:] IF trim(tag, ' ') <> ''])) AS tags
FROM (
    SELECT {_parse_integer_sql("f[1]", "BIGINT")} AS item_id, count(*) AS n_lines, arg_max(f[2:], line_no) AS attrs
    FROM (SELECT line_no, string_split(line_text, ',') AS f FROM catalog_lines)
    GROUP BY item_id
)
WHERE item_id IS NOT NULL"""

ACTIVE_VOCABULARY = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_id, min(line_no) AS line_no
FROM (SELECT line_no, regexp_extract(line_text, '[^(),'']+') AS term FROM vocabulary_lines ORDER BY line_no LIMIT 1000)
WHERE NOT regexp_full_match(term, '{WHITESPACE_PATTERN}*')
GROUP BY term"""

EXPORTED_COMMENT_LINES = r"""
SELECT doc_id,
       CASE WHEN user_no IS NULL OR item_id IS NULL THEN 'rejected'
            WHEN stars IS NULL THEN 'unrated' ELSE 'rated' END AS kind,
       CASE WHEN kind <> 'rejected' THEN array_to_string(
           [regexp_replace(field, '\r|\n|##\*##', ' ', 'g')
            FOR field IN [user_no, CAST(item_id AS VARCHAR), stars, coalesce(body, '')] IF field IS NOT NULL],
           '##*##') END AS line_text
FROM book_comments"""
