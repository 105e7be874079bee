"""Parsers and formatters for the rating, comment, catalog and vocabulary text formats.

None of the formats has a header, quoting or escaping. A parser takes rows with a ``line_text`` column,
preserves the input columns and adds the parsed fields and a ``status``: ``ok`` or the rejection reason.
Parsers also work on streaming DataFrames.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.fields import parse_integer, strip_whitespace
from starshelf.operators import vocabulary

# user_no,item_id,rating  and  item_id,title,tag,tag,...
COMMA = ","
# user_no##*##item_id##*##body, with the stars before the body if the comment is rated
COMMENT_SEPARATOR = "##*##"
# ('term', count); the term is the first run of characters other than parentheses, commas and single quotes
VOCABULARY_LINE_FORMAT = "('%s', %d)"
VOCABULARY_TERM_PATTERN = "[^(),']+"

STATUS_OK = "ok"
RATED = "rated"
UNRATED = "unrated"
REJECTED = "rejected"


def _split_fields(
    lines: DataFrame, text: Column, separator: str, limit: int, **field_exprs: Column
) -> DataFrame:
    """Split each line into ``fields``, then add the ``field_exprs`` columns and the field count ``n_fields``.

    The columns are emitted by a single-row generator. Otherwise Spark would re-evaluate the split in
    every filter that references them.
    """
    record = F.struct(
        F.size("fields").alias("n_fields"),
        *(expr.alias(name) for name, expr in field_exprs.items()),
    )
    split_df = lines.withColumn("fields", F.split(text, re.escape(separator), limit))
    return split_df.select(*lines.columns, F.inline(F.array(record)))


def _with_parse_status(
    split_df: DataFrame, input_cols: list[str], error_reason: Column, fields: list[str]
) -> DataFrame:
    status = error_reason.otherwise(STATUS_OK)
    return split_df.select(
        *input_cols,
        status.alias("status"),
        *(F.when(status == STATUS_OK, F.col(f)).alias(f) for f in fields),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add ``status, user_no, item_id, rating``. Fields after the third are ignored."""
    field_exprs = {
        "user_no": F.get("fields", 0),
        "item_id": parse_integer(F.get("fields", 1), "bigint"),
        "rating": parse_integer(F.get("fields", 2), "int"),
    }
    error_reason = (
        F.when(F.col("n_fields") < 3, "short")
        .when(F.isnull("item_id"), "bad_item")
        .when(F.isnull("rating"), "bad_rating")
    )
    return _with_parse_status(
        _split_fields(lines, F.col("line_text"), COMMA, 4, **field_exprs),
        lines.columns,
        error_reason,
        list(field_exprs),
    )


def parse_comments(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Add ``status, user_no, item_id, stars, body``, parsing each line in the format set by its ``kind`` column.

    If ``kind`` is given, other lines are filtered out. Only rated lines are stripped of surrounding
    whitespace, and only they may lack a valid ``item_id``, because training does not use it. A body is
    truncated at the first separator it contains.
    """
    if kind:
        lines = lines.filter(F.col("kind") == kind)
    is_rated = F.col("kind") == RATED
    body_index = F.when(is_rated, 3).otherwise(2)
    text = F.when(is_rated, strip_whitespace(F.col("line_text"))).otherwise(
        F.col("line_text")
    )
    field_exprs = {
        "user_no": F.get("fields", 0),
        "item_id": parse_integer(F.get("fields", 1), "bigint"),
        "stars": F.when(is_rated, F.get("fields", 2)),
        "body": F.get("fields", body_index),
    }
    error_reason = F.when(F.col("n_fields") <= body_index, "short").when(
        ~is_rated & F.isnull("item_id"), "bad_item"
    )
    return _with_parse_status(
        _split_fields(lines, text, COMMENT_SEPARATOR, 5, **field_exprs),
        lines.columns,
        error_reason,
        list(field_exprs),
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Add ``status, item_id, attrs``, where ``attrs`` holds all fields after the item ID, unchanged."""
    field_exprs = {
        "item_id": parse_integer(F.get("fields", 0), "bigint"),
        "attrs": F.slice("fields", 2, F.size("fields")),
    }
    error_reason = F.when(F.isnull("item_id"), "bad_item")
    return _with_parse_status(
        _split_fields(lines, F.col("line_text"), COMMA, -1, **field_exprs),
        lines.columns,
        error_reason,
        list(field_exprs),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == STATUS_OK).drop("status", "line_text")


def drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on valid lines, keeping it only where parsing failed."""
    return parsed.withColumn(
        "line_text", F.when(F.col("status") != STATUS_OK, F.col("line_text"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their input columns and the rejection ``reason``."""
    input_cols = parsed.columns[: parsed.columns.index("status")]
    return parsed.filter(F.col("status") != STATUS_OK).select(
        *input_cols, F.col("status").alias("reason")
    )


def deduplicate_catalog(entries: DataFrame) -> DataFrame:
    """Keep the last valid catalog line for each book. Tags are trimmed, deduplicated and sorted."""
    books = entries.groupBy("item_id").agg(
        F.count("*").alias("n_lines"), F.max_by("attrs", "line_no").alias("attrs")
    )
    trimmed_tags = F.transform(
        F.slice("attrs", 2, F.size("attrs")), lambda tag: F.trim(tag)
    )
    tags = F.sort_array(F.array_distinct(F.array_remove(trimmed_tags, "")))
    return books.withColumns({"title": F.get("attrs", 0), "tags": tags})


def parse_vocabulary(lines: DataFrame, max_size: int) -> DataFrame:
    """Return ``term, term_id, line_no`` for the distinct terms in the first ``max_size`` lines.

    Blank and duplicate lines count toward the limit. A line may be a bare term or a full ``('term', count)`` entry.
    """
    first_lines = lines.orderBy("line_no").limit(max_size)
    entries = first_lines.withColumn(
        "term", F.regexp_extract("line_text", VOCABULARY_TERM_PATTERN, 0)
    )
    terms = (
        entries.filter(strip_whitespace(F.col("term")) != "")
        .groupBy("term")
        .agg(F.min("line_no").alias("line_no"))
    )
    return vocabulary.index_capped_terms(terms, max_size).select(
        "term", "term_id", "line_no"
    )


def format_rating_line() -> Column:
    return F.concat_ws(COMMA, "user_no", "item_id", "rating").alias("line_text")


def format_vocabulary_line() -> Column:
    return F.format_string(VOCABULARY_LINE_FORMAT, "term", "freq").alias("line_text")


def format_comments(comments: DataFrame) -> DataFrame:
    """Add ``kind`` and ``line_text`` to each stored comment.

    A comment with a null ``user_no`` or ``item_id`` is marked as rejected and gets a null ``line_text``.
    Line breaks and separators inside a field are replaced with spaces, since the format cannot escape them.
    """
    kind = (
        F.when(F.isnull("user_no") | F.isnull("item_id"), REJECTED)
        .when(F.isnull("stars"), UNRATED)
        .otherwise(RATED)
    )
    fields = (
        F.col("user_no"),
        F.col("item_id").cast("string"),
        F.col("stars"),
        F.coalesce("body", F.lit("")),
    )
    sanitized_fields = (
        F.regexp_replace(field, rf"\r|\n|{re.escape(COMMENT_SEPARATOR)}", " ")
        for field in fields
    )
    line = F.when(kind != REJECTED, F.concat_ws(COMMENT_SEPARATOR, *sanitized_fields))
    return comments.withColumns({"kind": kind, "line_text": line})
