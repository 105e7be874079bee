"""Lookup table that maps free-text user keys to integer IDs and back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.lookups import join_lookup
from starshelf.operators.ranking import add_row_numbers


def _distinct_user_keys(df: DataFrame) -> DataFrame:
    return df.select("user_no").dropna().distinct()


def build(df: DataFrame) -> DataFrame:
    """Build the ``user_no, user_id`` dictionary, assigning sequential IDs from 0 in key order."""
    return add_row_numbers(_distinct_user_keys(df), ["user_no"], "user_id")


def get_next_id(dictionary: DataFrame) -> int:
    """Return the maximum ``user_id`` plus one, or 0 if the dictionary is empty."""
    max_id = dictionary.agg(F.max("user_id")).first()[0]
    return 0 if max_id is None else max_id + 1


def build_new_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return entries for users in ``df`` that are missing from the dictionary, continuing its IDs in key order."""
    new_users = _distinct_user_keys(df).join(dictionary, "user_no", "left_anti")
    return add_row_numbers(
        new_users, ["user_no"], "user_id", start=get_next_id(dictionary)
    )


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_id`` by joining on ``user_no``, dropping rows with unknown users."""
    return join_lookup(df, dictionary.select("user_no", "user_id"), "user_no")


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_no`` by joining on ``user_id``, dropping rows with unknown IDs."""
    return join_lookup(df, dictionary.select("user_no", "user_id"), "user_id")
