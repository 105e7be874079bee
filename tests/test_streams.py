"""Test that streaming results are unaffected by batching, input order, duplicates and restarts."""

import random
import threading
import time
from collections import Counter
from statistics import median
from unittest import mock

import pytest

from starshelf.operators import lookups
from starshelf.plans import line_files_sql, rating_tables_sql
from starshelf.scratch import materialize
from starshelf.session import local_frame
from starshelf.sources import schemas
from starshelf.sources.growing_tables import AppendTable
from starshelf.sources.outputs import Outputs
from starshelf.streaming import comment_streams, rating_streams, request_streams
from starshelf.streaming.runner import InputRewrittenError
from tests import brute_force
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    append_table_file,
    get_physical_plan,
    collect_rows,
    load_saved_vectors,
    settings,
    collect_sql_rows,
    stopping_at,
    pad_vector,
    write_tables,
    write_text,
)
from tests.test_against_sql import SQL_BY_JOB

# Maps each job to its streaming input tables and the output table whose write is interrupted.
STREAM_CASES = {
    rating_streams.stream_ingest_ratings: (["rating_lines"], "current_ratings"),
    rating_streams.stream_augment_ratings: (
        ["rating_lines", "comment_lines"],
        "training_ratings",
    ),
    rating_streams.stream_daily_error: (["book_ratings"], "days"),
    rating_streams.stream_trending_items: (["book_ratings"], "daily_counts"),
    rating_streams.stream_user_vectors: (["book_ratings"], "vectors"),
    comment_streams.stream_ratings_from_nb: (["comment_lines"], "ratings"),
    comment_streams.stream_keyword_frequency: (["comment_lines"], "counts"),
    comment_streams.stream_item_sentiment: (["book_comments"], "weeks"),
    comment_streams.stream_match_comment_ratings: (
        ["book_comments", "book_ratings"],
        "matches",
    ),
    request_streams.stream_answer_requests: (["user_requests"], "answers"),
}
QUARANTINE_CASES = {
    rating_streams.stream_ingest_ratings: (
        "ingest_ratings",
        line_files_sql.PARSED_RATING_LINES,
    ),
    comment_streams.stream_ratings_from_nb: (
        "ratings_from_nb",
        line_files_sql.PARSED_UNRATED_LINES,
    ),
}


@pytest.mark.parametrize("job", STREAM_CASES)
def test_handles_out_of_order_input_restart_and_batch_replay(
    spark, dirty_dir, tmp_path, output_dir, job
):
    streamed_tables, output_table = STREAM_CASES[job]
    tables = generate_dirty_tables()
    input_dir = tmp_path / "inbox"
    for name, table in tables.items():
        random.Random(name).shuffle(table)
        for batch in (
            (table[0::3], table[1::3]) if name in streamed_tables else (table,)
        ):
            append_table_file(input_dir, name, batch)

    with stopping_at(output_table, after_successes=1):
        job(spark, str(input_dir), output_dir)
    with stopping_at(output_table, completed=True):
        job(spark, str(input_dir), output_dir)
    for name in streamed_tables:
        append_table_file(input_dir, name, tables[name][2::3])
    result_df = job(spark, str(input_dir), output_dir)

    if job is rating_streams.stream_user_vectors:
        ratings = collect_sql_rows(
            f"SELECT user_no, item_id, rating FROM ({rating_tables_sql.DISTINCT_RATINGS})",
            dirty_dir,
        )
        expected = brute_force.solve_ridge_vectors(
            ratings, load_saved_vectors(dirty_dir)[1]
        )
        assert_rows_equal(
            result_df, [(user, *values) for user, values in expected.items()]
        )
    else:
        assert_matches_sql(result_df, SQL_BY_JOB[job], dirty_dir)
    if job in QUARANTINE_CASES:
        name, parsed_sql = QUARANTINE_CASES[job]
        folder = Outputs(spark, output_dir).folder(
            f"{name}/quarantine/{streamed_tables[0]}"
        )
        quarantined_rows = collect_rows(
            AppendTable(
                folder, f"{schemas.TABLE_SCHEMAS[streamed_tables[0]]}, reason STRING"
            ).read()
        )
        assert [(row[0], row[-1]) for row in quarantined_rows] == [
            row[:2] for row in collect_sql_rows(parsed_sql, dirty_dir) if row[1] != "ok"
        ]


def test_streams_text_files_and_keeps_latest_rating(spark, tmp_path, output_dir):
    def write_and_ingest(file_name, text):
        (tmp_path / file_name).write_bytes(text.encode())
        return collect_rows(
            rating_streams.stream_augment_ratings(
                spark, str(tmp_path), output_dir
            ).drop("source_id")
        )

    # The comments and ratings are synthetic.
    append_table_file(tmp_path, "sentiment_terms", [("good", 0, 50), ("bad", 50, 0)])
    for folder in ("rating_lines", "comment_lines/unrated"):
        (tmp_path / folder).mkdir(parents=True)
    comments = "u##*##1##*##bad\r\nu##*##2##*##bad\r\nu##*##2##*##good\r\n"
    assert write_and_ingest("comment_lines/unrated/a.txt", comments) == [
        ("u", 1, 1, "derived"),
        ("u", 2, 5, "derived"),
    ]
    assert write_and_ingest("rating_lines/z.txt", "u,1,2\ru,1,3\r") == [
        ("u", 1, 3, "explicit"),
        ("u", 2, 5, "derived"),
    ]
    assert write_and_ingest("rating_lines/a.txt", "u,1,4\n") == [
        ("u", 1, 4, "explicit"),
        ("u", 2, 5, "derived"),
    ]


def test_ingests_appended_lines_once_and_rejects_rewritten_file(
    spark, tmp_path, output_dir
):
    def write_and_ingest(*lines):
        write_text(tmp_path / "rating_lines.txt", *lines)
        return collect_rows(
            rating_streams.stream_ingest_ratings(spark, str(tmp_path), output_dir)
        )

    assert write_and_ingest("u,1,2", "v,1,3") == [("u", 1, 2, 1, 1), ("v", 1, 3, 2, 1)]
    for _ in range(2):
        assert write_and_ingest("u,1,2", "v,1,3", "v,1,3", "u,1,5") == [
            ("u", 1, 5, 4, 2),
            ("v", 1, 3, 3, 2),
        ]
    with pytest.raises(InputRewrittenError):
        write_and_ingest("u,1,1", "v,1,3", "v,1,3", "u,1,5")


def test_resumes_when_parquet_file_is_replaced_with_more_rows(
    spark, tmp_path, output_dir
):
    lines = [(1, "f", "u,1,2"), (2, "f", "u,1,4")]
    for n, rating in ((1, 2), (2, 4)):
        input_dir = write_tables(tmp_path / "data", rating_lines=lines[:n])
        assert collect_rows(
            rating_streams.stream_ingest_ratings(spark, input_dir, output_dir)
        ) == [("u", 1, rating, n, n)]


def test_period_filter_pushes_down_separate_range_for_late_row(spark):
    periods_df = materialize(spark.range(100).toDF("period"))
    filtered_df = periods_df.filter(
        comment_streams.build_period_filter_from_rows(
            periods_df.filter("period IN (10, 62, 63)"), reach=2
        )
    )
    assert (
        "LessThanOrEqual(period,12)),And(GreaterThanOrEqual(period,60)"
        in get_physical_plan(filtered_df)
    )
    assert collect_rows(filtered_df) == [
        (period,) for period in (*range(8, 13), *range(60, 66))
    ]


def test_user_vectors_with_broadcast_disabled(spark, small_dir):
    ratings = collect_sql_rows(
        f"SELECT user_no, item_id, rating FROM ({rating_tables_sql.DISTINCT_RATINGS})",
        small_dir,
    )
    expected = brute_force.solve_ridge_vectors(
        ratings, load_saved_vectors(small_dir)[1]
    )
    with settings(spark, NO_BROADCAST_CONF):
        vectors_df = rating_streams.stream_user_vectors(spark, small_dir)
        assert_rows_equal(
            vectors_df, [(user, *values) for user, values in expected.items()]
        )


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_aggregates_each_user_in_one_task_except_hot_keys(
    spark, tmp_path, output_dir, limits
):
    users = [f"u{n % 400}" for n in range(4000)] + ["hot"] * 60_000
    append_table_file(
        tmp_path, "item_factors", [(item, pad_vector(item)) for item in range(101)]
    )
    append_table_file(
        tmp_path,
        "book_ratings",
        [(n, user, n % 101, n % 5, None) for n, user in enumerate(users)] * 2,
    )
    with settings(
        spark, {**limits, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        vectors_df = rating_streams.stream_user_vectors(
            spark, str(tmp_path), output_dir
        )
    assert dict(collect_rows(vectors_df, "user_no", "n_ratings")) == Counter(users)
    observations_df = spark.read.parquet(f"{output_dir}/user_vectors/observations/rows")
    assert observations_df.count() == len(users)
    files_per_user = Counter(
        user
        for user, _ in set(
            collect_rows(observations_df, "user_no", "_metadata.file_name")
        )
    )
    assert median(files_per_user.values()) == 1 and files_per_user["hot"] >= 4


@pytest.mark.parametrize("completed", [False, True])
def test_user_vectors_count_edge_case_ratings_once_after_failure_between_streams(
    spark, tmp_path, output_dir, completed
):
    item_vectors = {1: pad_vector(1), 2: pad_vector(0, 1)}
    valid_ratings = [(1, "u", 1, 5, None), (2, "u", 1, -1, None), (3, "", 2, 4, None)]
    invalid_ratings = [
        (4, None, 1, 5, None),
        (5, "v", None, 5, None),
        (6, "v", 1, None, None),
        (7, "v", 9, 5, None),
    ]
    append_table_file(tmp_path, "item_factors", list(item_vectors.items()))
    for batch in (valid_ratings[:2] * 2 + invalid_ratings, [], valid_ratings):
        append_table_file(tmp_path, "book_ratings", batch)
    with stopping_at("staging", completed=completed):
        rating_streams.stream_user_vectors(spark, str(tmp_path), output_dir)
    expected = brute_force.solve_ridge_vectors(
        [rating[1:4] for rating in valid_ratings], item_vectors
    )
    vectors_df = rating_streams.stream_user_vectors(spark, str(tmp_path), output_dir)
    assert_rows_equal(
        vectors_df, [(user, *values) for user, values in expected.items()]
    )


def test_user_vectors_are_empty_without_item_factors(spark, tmp_path):
    append_table_file(tmp_path, "item_factors", [])
    for rating_id in (1, 2):
        append_table_file(tmp_path, "book_ratings", [(rating_id, "u", 1, 5, None)])
    assert collect_rows(rating_streams.stream_user_vectors(spark, str(tmp_path))) == []


def test_follow_mode_passes_batches_to_downstream_query(spark, tmp_path, output_dir):
    folder = Outputs(spark, output_dir).folder("user_vectors/vectors")
    deadline = time.monotonic() + 120
    append_table_file(
        tmp_path, "item_factors", [(1, pad_vector(1)), (2, pad_vector(0, 1))]
    )
    append_table_file(tmp_path, "book_ratings", [(1, "u", 1, 5, None)])
    stream_thread = threading.Thread(
        target=rating_streams.stream_user_vectors,
        args=(spark, str(tmp_path), output_dir, None, True),
    )
    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        lookups, "local_frame", wraps=local_frame
    ) as hot_keys_spy:
        stream_thread.start()
        try:
            for n_batches in (1, 2):
                while len(list(folder.newest_first())) < n_batches:
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
                append_table_file(
                    tmp_path,
                    "book_ratings",
                    [(10 + n, "v", 2, 4, None) for n in range(5000)],
                )
        finally:
            spark.streams.active[0].stop()
            stream_thread.join()
    assert not spark.streams.active
    assert {
        item for call in hot_keys_spy.call_args_list for item, _ in call.args[1]
    } == {2}
    vectors_df = rating_streams.stream_user_vectors(spark, str(tmp_path), output_dir)
    assert collect_rows(vectors_df, "user_no", "n_ratings") == [("u", 1), ("v", 5000)]


def test_follow_mode_ingests_new_files(spark, tmp_path, output_dir):
    folder = Outputs(spark, output_dir).folder("ingest_ratings/current_ratings")

    def await_batches(n):
        deadline = time.monotonic() + 120
        while len(list(folder.newest_first())) < n:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    append_table_file(tmp_path, "rating_lines", [(2, "second.txt", "u,1,5")])
    stream_thread = threading.Thread(
        target=rating_streams.stream_ingest_ratings,
        args=(spark, str(tmp_path), output_dir, True),
    )
    stream_thread.start()
    try:
        await_batches(1)
        append_table_file(tmp_path, "rating_lines", [(1, "first.txt", "u,1,3")])
        await_batches(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
    assert collect_rows(
        rating_streams.stream_ingest_ratings(spark, str(tmp_path), output_dir)
    ) == [("u", 1, 5, 2, 2)]
