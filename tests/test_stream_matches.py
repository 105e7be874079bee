"""Tests for matching streaming comments with streaming ratings. All comments and ratings are synthetic."""

from datetime import datetime, timedelta
from unittest import mock

from starshelf.operators.nearest_in_time import with_nearest_rating
from starshelf.scratch import materialize
from starshelf.streaming import comment_streams
from starshelf.streaming.comment_streams import stream_match_comment_ratings
from tests.support import (
    NO_BROADCAST_CONF,
    append_table_file,
    collect_rows,
    settings,
    stopping_at,
)

SECONDS_PER_HOUR = 3600


def timestamp_at(hours):
    return (
        None if hours is None else datetime(1969, 12, 31, 23) + timedelta(hours=hours)
    )


def make_comment(doc_id, user, hours, item=1, stars=None):
    return doc_id, user, item, stars, None, timestamp_at(hours)


def make_rating(rating_id, user, hours, item=1, stars=4):
    return rating_id, user, item, stars, timestamp_at(hours)


def test_only_ratings_near_a_comment_are_searched(spark, tmp_path, output_dir):
    append_table_file(tmp_path, "book_comments", [make_comment(1, "u", 0)])
    searched_ids = []

    def nearest_rating_spy(comments, ratings):
        searched_ids.append(collect_rows(ratings, "rating_id"))
        return with_nearest_rating(comments, ratings)

    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        comment_streams, "with_nearest_rating", nearest_rating_spy
    ):
        for first_id, hours in ((100, -5), (200, 9)):
            other_ratings = [
                make_rating(first_id + n, f"v{n}", 0) for n in range(2, 50)
            ]
            append_table_file(
                tmp_path,
                "book_ratings",
                [
                    make_rating(first_id, "u", hours),
                    make_rating(first_id + 1, "u", 2000),
                    *other_ratings,
                ],
            )
            assert collect_rows(
                stream_match_comment_ratings(spark, str(tmp_path), output_dir)
            ) == [(1, 100, 4, -5 * SECONDS_PER_HOUR)]
    assert searched_ids == [[(100,)], [(100,), (200,)]]


def test_handles_late_duplicate_and_incomplete_rows_with_failure_after_event_log_write(
    spark, tmp_path, output_dir
):
    comments = [
        make_comment(1, "u", 0),
        make_comment(2, None, 0),
        make_comment(3, "u", None),
        make_comment(4, "u", 0, stars="5"),
    ]
    ratings = [
        make_rating(1, "u", 168),
        make_rating(2, "", -168),
        make_rating(3, "v", 168.001),
        make_rating(4, None, 0),
    ]
    ratings += [
        make_rating(5, "u", None),
        make_rating(6, "u", 0, stars=None),
        make_rating(7, "u", 0, item=None),
    ]

    def append_and_match(new_comments, new_ratings):
        append_table_file(tmp_path, "book_comments", new_comments)
        append_table_file(tmp_path, "book_ratings", new_ratings)
        return collect_rows(
            stream_match_comment_ratings(spark, str(tmp_path), output_dir)
        )

    with stopping_at("events", completed=True):
        append_and_match(comments * 2, ratings * 2)
    assert append_and_match([], []) == [(1, 1, 4, 168 * SECONDS_PER_HOUR)]
    updated_matches = append_and_match(
        [*comments, make_comment(5, "", 0), make_comment(6, "v", 0)],
        [make_rating(8, "u", -168, stars=10)],
    )
    assert updated_matches == [
        (1, 8, 10, -168 * SECONDS_PER_HOUR),
        (5, 2, 4, -168 * SECONDS_PER_HOUR),
    ]


def test_ratings_for_hot_user_item_key_are_distributed_across_tasks(spark):
    key_exprs = "'u' AS user_no", "if(id % 2 = 0, 0, id) AS item_id", "0L AS period"
    events_df = materialize(
        spark.range(0, 40_000, 1, 8).selectExpr("xxhash64(id) AS rating_id", *key_exprs)
    )
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.files.maxPartitionBytes": "1m"}
    ):
        filtered_df = comment_streams._filter_events_near_comments(
            events_df, events_df.filter("item_id < 1000")
        )
    rows_per_task = [
        n for _, n in collect_rows(filtered_df.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_task) == 20_500 and max(rows_per_task) < 10_000
