"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "book_ratings": "rating_id BIGINT, user_no STRING, item_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ",
    "book_comments": (
        "doc_id BIGINT, user_no STRING, item_id BIGINT, stars STRING, body STRING, posted_at TIMESTAMP_NTZ"
    ),
    "rating_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "comment_lines": "doc_id BIGINT, file_name STRING, kind STRING, line_text STRING",
    "catalog_lines": "line_no BIGINT, line_text STRING",
    "vocabulary_lines": "line_no BIGINT, line_text STRING",
    "user_requests": "request_id BIGINT, user_no STRING, requested_at TIMESTAMP_NTZ",
    "user_factors": "user_id BIGINT, user_no STRING, features ARRAY<FLOAT>",
    "item_factors": "item_id BIGINT, features ARRAY<FLOAT>",
    "blocked_terms": "term STRING",
    "lexicon": "word STRING, freq BIGINT, weight DOUBLE",
    "sentiment_terms": "term STRING, neg_count BIGINT, pos_count BIGINT",
}

# Tables that can also be supplied as text files, mapped to their line number column.
LINE_NUMBER_COLUMNS = {
    "rating_lines": "line_id",
    "comment_lines": "doc_id",
    "catalog_lines": "line_no",
    "vocabulary_lines": "line_no",
}


def get_column_names(table: str) -> list[str]:
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names
