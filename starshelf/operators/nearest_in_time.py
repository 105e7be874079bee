"""As-of join of each comment to the rating nearest in time for the same user and item."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import with_shuffle_partitions
from starshelf.operators.ratings import PAIR_COLUMNS, distinct_pairs
from starshelf.scratch import materialize

# Target number of ratings per task when joining them to the commented pairs and sorting.
RATINGS_PER_TASK = 500_000


def _adjacent_matches(
    group: list[str],
    time_column: str,
    latest_column: str,
    earliest_column: str,
    own_row: bool,
) -> dict[str, Column]:
    """Return window expressions for each row's previous and next match in its group, both computed in linear time."""
    window = Window.partitionBy(*group).rowsBetween(
        Window.unboundedPreceding, 0 if own_row else -1
    )
    return {
        f"before_{time_column}": F.max(latest_column).over(
            window.orderBy(F.asc(time_column))
        ),
        f"after_{time_column}": F.min(earliest_column).over(
            window.orderBy(F.desc(time_column))
        ),
    }


def _build_timeline(comment_times: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per user, item and timestamp, with ``has_comment`` and the highest-ID rating as ``match``."""
    valid_ratings = ratings.select(
        *PAIR_COLUMNS, "rated_at", "rating_id", "rating"
    ).dropna()
    rating_events = join_lookup(
        valid_ratings, distinct_pairs(comment_times), PAIR_COLUMNS, "left_semi"
    ).select(
        *PAIR_COLUMNS,
        F.col("rated_at").alias("instant"),
        F.struct("rated_at", "rating_id", "rating").alias("match"),
    )
    comment_events = comment_times.select(
        *PAIR_COLUMNS, F.col("posted_at").alias("instant")
    )
    grouped_events = rating_events.unionByName(
        comment_events, allowMissingColumns=True
    ).groupBy(*PAIR_COLUMNS, "instant")
    timeline = grouped_events.agg(
        F.max("match").alias("match"), F.bool_or(F.isnull("match")).alias("has_comment")
    )
    return timeline.withColumn(
        "hour",
        F.unix_date(F.to_date("instant")).cast("bigint") * 24 + F.hour("instant"),
    )


def with_nearest_rating(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rated_at, rating_id, rating`` of the nearest rating, before or after; ties go to the highest ID.

    To avoid a many-to-many join, comments and ratings are unioned into one timeline per user and item.
    The timeline is bucketed by hour so that a hot key spreads over many tasks. Candidates from other
    hours are joined in from a summary with one row per hour. Null keys and null timestamps never match.
    """
    ratings = with_shuffle_partitions(
        ratings, math.ceil(ratings.count() / RATINGS_PER_TASK)
    )
    timeline = materialize(
        _build_timeline(comments.select(*PAIR_COLUMNS, "posted_at").dropna(), ratings)
    )
    hourly_summary = timeline.groupBy(*PAIR_COLUMNS, "hour").agg(
        F.max("match").alias("latest"), F.min("match").alias("earliest")
    )
    other_hours = hourly_summary.withColumns(
        _adjacent_matches(PAIR_COLUMNS, "hour", "latest", "earliest", own_row=False)
    )
    same_hour = timeline.withColumns(
        _adjacent_matches(
            [*PAIR_COLUMNS, "hour"], "instant", "match", "match", own_row=True
        )
    )

    def distance(match: Column) -> Column:
        gap = F.abs(match["rated_at"] - F.col("instant"))
        return F.when(
            match.isNotNull(),
            F.struct(gap.alias("gap"), F.bitwise_not(match["rating_id"]).alias("tie")),
        )

    before = F.coalesce("before_instant", "before_hour")
    after = F.coalesce("after_instant", "after_hour")
    nearest = F.when(
        before.isNull() | (distance(after) < distance(before)), after
    ).otherwise(before)
    matches = (
        same_hour.filter("has_comment")
        .join(other_hours, [*PAIR_COLUMNS, "hour"])
        .select(
            *PAIR_COLUMNS, F.col("instant").alias("posted_at"), nearest.alias("nearest")
        )
        .dropna(subset="nearest")
        .select(*PAIR_COLUMNS, "posted_at", "nearest.*")
    )
    return join_lookup(
        comments,
        materialize(matches, comments.sparkSession),
        [*PAIR_COLUMNS, "posted_at"],
        "left",
    )
