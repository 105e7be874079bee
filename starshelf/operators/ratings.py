"""Filter, deduplicate, merge and audit ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import sum_counts
from starshelf.functions.stars import STAR_LEVELS, MAX_RATING
from starshelf.operators.lookups import (
    join_costly,
    join_lookup,
    sample_for_skew_detection,
)
from starshelf.scratch import materialize

PAIR_COLUMNS = ["user_no", "item_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating"]
# Default train/test cutoff for experiments: the time at which the current model was saved.
SPLIT_TIME = "2024-09-01 00:00:00"


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, book or rating."""
    return ratings.dropna(subset=RATING_COLUMNS)


def deduplicate_ratings(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one complete rating per ``rating_id``. Rows that share an id are assumed to be exact duplicates."""
    return (
        drop_incomplete(ratings)
        .select("rating_id", *RATING_COLUMNS, *extra_columns)
        .distinct()
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user-book pairs."""
    return df.select(*PAIR_COLUMNS).dropna().distinct()


def loved_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-book pairs that received the maximum rating at least once."""
    return distinct_pairs(ratings.filter(F.col("rating") == MAX_RATING))


def count_ratings(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate identical complete ratings into one row with their count ``n``, so that duplicates are joined only once."""
    return (
        drop_incomplete(ratings)
        .groupBy(*RATING_COLUMNS, *extra_columns)
        .agg(F.count("*").alias("n"))
    )


def materialize_rating_counts(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize :func:`count_ratings` in key order, so per-user sums combine map-side and a hot user spans several tasks."""
    return materialize(
        count_ratings(ratings, *extra_columns)
        .repartitionByRange(*PAIR_COLUMNS)
        .sortWithinPartitions(*PAIR_COLUMNS)
    )


def is_at_or_after(time_column: str, cutoff: str) -> Column:
    """Check that a row's UTC timestamp is non-null and at or after ``cutoff``, regardless of the session time zone."""
    return F.isnotnull(time_column) & (
        F.col(time_column) >= F.lit(cutoff).cast("timestamp_ntz")
    )


def latest_per_pair(ratings: DataFrame, *order_columns: str) -> DataFrame:
    """Return each pair's latest ``rating`` according to ``order_columns``, treating nulls as oldest."""
    # A plain column allows hash aggregation; a struct forces sort aggregation.
    order = F.struct(*order_columns) if len(order_columns) > 1 else order_columns[0]
    return ratings.groupBy(*PAIR_COLUMNS).agg(F.max_by("rating", order).alias("rating"))


def current(stored: DataFrame, incoming_lines: DataFrame) -> DataFrame:
    """Return each pair's ``rating`` and ``line_id`` from its last incoming line, falling back to its latest stored rating."""
    last_line_aggs = F.max_by("rating", "line_id").alias("delivered"), F.max(
        "line_id"
    ).alias("line_id")
    latest_stored = latest_per_pair(drop_incomplete(stored), "rated_at", "rating_id")
    merged = latest_stored.join(
        incoming_lines.groupBy(*PAIR_COLUMNS).agg(*last_line_aggs), PAIR_COLUMNS, "full"
    )
    return merged.select(
        *PAIR_COLUMNS, F.coalesce("delivered", "rating").alias("rating"), "line_id"
    )


def exclude_pairs(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose user-book pair does not occur in ``excluded``."""
    return join_costly(df, distinct_pairs(excluded), PAIR_COLUMNS, "left_anti")


def union_with_origin(explicit: DataFrame, derived: DataFrame) -> DataFrame:
    """Union explicit ratings with ratings derived from comments, adding ``origin`` and ``source_id``."""

    def with_origin(ratings: DataFrame, origin: str, id_column: str) -> DataFrame:
        return ratings.select(
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("source_id"),
            *RATING_COLUMNS
        )

    return with_origin(explicit, "explicit", "line_id").unionByName(
        with_origin(derived, "derived", "doc_id")
    )


def augment(explicit: DataFrame, derived: DataFrame) -> DataFrame:
    """Return all explicit ratings, plus the ratings derived from comments for pairs that have no explicit one."""
    return union_with_origin(
        explicit, exclude_pairs(derived.select("doc_id", *RATING_COLUMNS), explicit)
    )


def union_users_and_items(
    users: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Union per-user and per-book metrics into one table keyed by ``side`` and ``entity``."""

    def with_entity_key(df: DataFrame, side: str, key: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"),
            F.col(key).cast("string").alias("entity"),
            *columns
        )

    return with_entity_key(users, "user", "user_no").unionByName(
        with_entity_key(items, "item", "item_id")
    )


def audit(
    ratings: DataFrame,
    catalog: DataFrame,
    model_users: DataFrame,
    model_items: DataFrame,
) -> DataFrame:
    """Count nulls, duplicates, out-of-range values and unknown keys in stored ratings, as ``finding, n`` rows."""
    counts_per_id = ratings.groupBy("rating_id", *RATING_COLUMNS).count()
    pair_stats = counts_per_id.groupBy(*PAIR_COLUMNS).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_ids"),
        F.count_if(F.isnull("rating")).alias("n_null"),
        F.count_if(~F.col("rating").between(STAR_LEVELS[0], MAX_RATING)).alias(
            "n_outside"
        ),
    )
    foreign_key_checks = {
        "item_not_in_catalog": ("item_id", catalog),
        "item_not_in_model": ("item_id", model_items),
        "user_not_in_model": ("user_no", model_users),
    }
    for finding, (key, table) in foreign_key_checks.items():
        pair_stats = join_lookup(
            pair_stats,
            table.select(key, F.lit(False).alias(finding)),
            key,
            "left",
            sample_for_skew_detection(ratings),
        )

    def id_count_when(condition: Column) -> Column:
        return F.when(condition, F.col("n_ids"))

    findings = {
        "rows": F.col("n_rows"),
        "redelivered": F.col("n_rows") - F.col("n_ids"),
        "null_user": id_count_when(F.isnull("user_no")),
        "null_item": id_count_when(F.isnull("item_id")),
        "null_rating": F.col("n_null"),
        "out_of_range": F.col("n_outside"),
        "rerated": id_count_when(F.isnotnull("user_no") & F.isnotnull("item_id")) - 1,
        **{
            finding: id_count_when(F.isnotnull(key) & F.isnull(finding))
            for finding, (key, _) in foreign_key_checks.items()
        },
    }
    totals = pair_stats.agg(
        *(sum_counts(count).alias(finding) for finding, count in findings.items())
    )
    return totals.unpivot([], list(findings), "finding", "n")
