"""Test the outputs and crash recovery of the conversion jobs. All comments are synthetic."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from starshelf.operators import segmentation
from starshelf.operators.nearest_in_time import with_nearest_rating
from starshelf.plans import (
    classifiers,
    conversion,
    conversion_sql,
    line_files,
    line_files_sql,
    sentiment,
    sentiment_sql,
)
from starshelf.session import local_frame
from starshelf.sources import models, schemas
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    append_table_file,
    collect_rows,
    collect_sql_rows,
    stopping_at,
    read_text_lines,
    write_tables,
    write_text,
)


@pytest.mark.parametrize(
    "job", [conversion.ratings_from_nb, conversion.ratings_from_sentiment]
)
def test_derived_ratings_are_appended_to_existing_lines(
    spark, dirty_dir, output_dir, job
):
    outputs = Outputs(spark, output_dir)
    outputs.append_rating_lines(
        local_frame(
            spark, [("earlier", 1, 3)], "user_no STRING, item_id BIGINT, rating INT"
        )
    )
    derived_ratings = collect_rows(
        job(spark, dirty_dir, output_dir), "user_no", "item_id", "rating"
    )
    expected_lines = [
        "earlier,1,3",
        *(f"{user},{item},{rating}" for user, item, rating in derived_ratings),
    ]
    assert sorted(read_text_lines(outputs.path("rating_lines"))) == sorted(
        expected_lines
    )
    if job is conversion.ratings_from_nb:
        assert 0 < models.load_naive_bayes(outputs.folder("keyword_model")).prior < 1
    else:
        assert outputs.folder("reports/ratings_from_sentiment").current().notes == {
            "n_converted": len(derived_ratings)
        }


@pytest.mark.parametrize("finished", [0, 2])
def test_file_conversion_recovers_from_mid_batch_crash(
    spark, dirty_dir, output_dir, finished
):
    batches_folder = Outputs(spark, output_dir).folder("converted_comments")
    with stopping_at("converted_comments", after_successes=finished):
        conversion.convert_comment_files(
            spark, dirty_dir, output_dir, files_per_delivery=1
        )
    assert conversion.delivered(batches_folder, "files").count() == finished

    conversion.convert_comment_files(spark, dirty_dir, output_dir)
    final_version = batches_folder.current().number
    assert_matches_sql(
        conversion.convert_comment_files(spark, dirty_dir, output_dir),
        conversion_sql.FILE_SUMMARIES,
        dirty_dir,
    )
    assert batches_folder.current().number == final_version


def test_sentiment_update_counts_each_file_once_across_reruns_and_crashes(
    spark, dirty_dir, tmp_path, output_dir
):
    tables = generate_dirty_tables()
    tables["comment_lines"] = [
        line for line in tables["comment_lines"] if line[1] == "rated 2.txt"
    ]
    single_file_dir = write_tables(tmp_path / "one_file", **tables)
    sentiment.update_sentiment_model(spark, single_file_dir, output_dir)
    with stopping_at("sentiment_counts"):
        sentiment.update_sentiment_model(spark, dirty_dir, output_dir)
    assert_matches_sql(
        sentiment.update_sentiment_model(spark, single_file_dir, output_dir),
        sentiment_sql.UPDATED_COUNTS,
        single_file_dir,
    )
    for data_dir in (dirty_dir, single_file_dir, dirty_dir):
        assert_matches_sql(
            sentiment.update_sentiment_model(spark, data_dir, output_dir),
            sentiment_sql.UPDATED_COUNTS,
            dirty_dir,
        )


def test_same_file_name_in_new_directory_is_not_skipped(spark, tmp_path):
    data_dir = tmp_path / "a 100% odd+name"
    incremental_dir = str(tmp_path / "resumed")
    full_run_dir = str(tmp_path / "unbroken")
    jobs = (
        conversion.convert_comment_files,
        conversion.resume_comment_conversion,
        sentiment.update_sentiment_model,
    )
    append_table_file(data_dir, "sentiment_terms", [("good", 0, 50), ("bad", 50, 0)])
    for day, n_lines in (("day 2", 2), ("day+1", 3)):
        write_text(
            data_dir / f"comment_lines/{day}/unrated/m.txt",
            *["u##*##1##*##good"] * n_lines,
        )
        write_text(
            data_dir / f"comment_lines/{day}/rated/m.txt",
            *["u##*##1##*##5##*##fine"] * n_lines,
        )
        results = [
            collect_rows(job(spark, str(data_dir), incremental_dir)) for job in jobs
        ]
    assert results == [
        collect_rows(job(spark, str(data_dir), f"{full_run_dir}/{job.__name__}"))
        for job in jobs
    ]
    assert results[0] == [
        ("day 2/unrated/m.txt", 2, 0, 2, 10),
        ("day+1/unrated/m.txt", 3, 0, 3, 15),
    ]
    assert ("fine", 0, 5, "inserted") in results[2]
    stored_df = conversion.delivered(
        Outputs(spark, incremental_dir).folder("converted_comments"), "ratings"
    )
    assert collect_rows(stored_df, "doc_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_batch_size_is_respected_and_processed_files_are_not_reread(
    spark, tmp_path, output_dir
):
    append_table_file(tmp_path, "sentiment_terms", [("good", 0, 50)])
    for file_index in range(40):
        write_text(
            tmp_path / f"comment_lines/unrated/{file_index:02d}.txt", "u##*##1##*##good"
        )
    for n_processed in (2, 4):
        summaries_df = conversion.convert_comment_files(
            spark, str(tmp_path), output_dir, None, 2, one_delivery=True
        )
        assert summaries_df.count() == n_processed
        # Write a deliberately invalid checksum so that any further read of the first file fails.
        (tmp_path / "comment_lines/unrated/.00.txt.crc").write_bytes(
            b"crc\0\0\0\2\0oops"
        )


def test_user_keys_with_commas_are_reported(spark, output_dir):
    outputs = Outputs(spark, output_dir)
    schema = "user_no STRING, item_id BIGINT, rating INT"
    outputs.append_rating_lines(local_frame(spark, [("x", 1, 5)], schema))
    assert outputs.folder("reports/user_keys_with_commas").latest() is None
    outputs.append_rating_lines(
        local_frame(spark, [("x,7", 12, 5), ("y", 1, 5)], schema)
    )
    assert outputs.folder("reports/user_keys_with_commas").current().notes == {
        "n_lines": 1
    }


@pytest.mark.parametrize("by_hand", [False, True])
def test_ratings_use_edited_vocabulary(spark, small_dir, tmp_path, output_dir, by_hand):
    rated = collect_sql_rows(
        f"SELECT doc_id, body, stars = '5' FROM ({line_files_sql.VALID_RATED_LINES})",
        small_dir,
    )
    unrated = collect_sql_rows(
        f"SELECT doc_id, body, user_no, item_id FROM ({line_files_sql.VALID_UNRATED_LINES})",
        small_dir,
    )
    bodies_df = local_frame(spark, rated + unrated, "doc_id BIGINT, body STRING")
    keywords = dict(
        collect_rows(
            segmentation.extract_lexicon_keyword_lists(
                bodies_df, Inputs(spark, small_dir).lexicon()
            )
        )
    )
    counts = [
        Counter(
            word
            for doc_id, _, doc_label in rated
            if doc_label == label
            for word in keywords[doc_id]
        )
        for label in (0, 1)
    ]
    ranked_words = sorted(
        counts[0] + counts[1],
        key=lambda word: (-counts[0][word] - counts[1][word], word),
    )
    blocked_terms = {
        term
        for (term,) in collect_sql_rows("SELECT term FROM blocked_terms", small_dir)
    }
    edited_words = (
        ranked_words[::2]
        if by_hand
        else [word for word in ranked_words if word not in blocked_terms]
    )
    write_text(edited_file := tmp_path / "edited.txt", *edited_words)
    vocabulary = edited_words[:150]

    def log_joint(words, label):
        prior = sum(doc_label == label for *_, doc_label in rated) / len(rated)
        total = sum(counts[label][word] for word in vocabulary)
        return math.log(prior) + sum(
            math.log((counts[label][word] + 1) / (total + 2)) for word in words
        )

    feature_rows = [
        (doc_id, *user_item, [word for word in keywords[doc_id] if word in vocabulary])
        for doc_id, _, *user_item in unrated
    ]
    expected = [
        (*row, 5 if log_joint(row[-1], 1) - log_joint(row[-1], 0) > 1e-9 else 1)
        for row in feature_rows
    ]
    job_kwargs = {"edited_file": str(edited_file)} if by_hand else {}
    actual_df = conversion.ratings_from_edited_words(
        spark, small_dir, output_dir, cap=150, **job_kwargs
    )
    assert collect_rows(actual_df) == expected
    expected_lines = [
        f"{user},{item},{rating}" for _, user, item, _, rating in expected
    ]
    assert sorted(read_text_lines(f"{output_dir}/rating_lines")) == sorted(
        expected_lines
    )
    saved_vocabulary_df = line_files.load_vocabulary(
        spark, output_dir, cap=len(ranked_words)
    )
    assert collect_rows(saved_vocabulary_df, "line_no", "term") == list(
        enumerate(ranked_words, 1)
    )
    assert edited_file.read_text("utf-8").split() == edited_words


@pytest.mark.parametrize(
    "train, apply, folder",
    [
        (conversion.ratings_from_nb, classifiers.nb_classify, "keyword_model"),
        (
            conversion.ratings_from_edited_words,
            classifiers.nb_classify_by_words,
            "word_model",
        ),
    ],
)
def test_saved_model_reproduces_ratings_in_another_data_dir(
    spark, small_dir, tmp_path, output_dir, train, apply, folder
):
    expected = collect_rows(train(spark, small_dir, output_dir), "doc_id", "rating")
    comments_sql = f"SELECT doc_id, user_no, item_id, NULL, body FROM ({line_files_sql.VALID_UNRATED_LINES})"
    comments = collect_sql_rows(comments_sql, small_dir)
    subset_dir = write_tables(tmp_path / "elsewhere", book_comments=comments[::2])
    assert (
        collect_rows(
            apply(spark, subset_dir, model_dir=f"{output_dir}/{folder}"),
            "doc_id",
            "rating",
        )
        == expected[::2]
    )


def test_saved_star_model_reproduces_ratings(spark, small_dir, tmp_path, output_dir):
    expected = collect_rows(
        classifiers.star_classifier(spark, small_dir, output_dir).filter("NOT is_test")
    )
    comments = collect_sql_rows(
        "SELECT * FROM book_comments WHERE stars IS NULL", small_dir
    )
    unrated_dir = write_tables(tmp_path / "unrated", book_comments=comments)
    assert (
        collect_rows(
            classifiers.star_classifier(
                spark, unrated_dir, model_dir=f"{output_dir}/star_model"
            )
        )
        == expected
    )


def test_nearest_rating_matches_backward_forward_and_across_hour_boundaries(spark):
    def make_timestamp(minutes):
        return datetime(1969, 12, 31, 23) + timedelta(minutes=minutes)

    rating_offsets = [(1, 0), (2, 0), (9, 20), (4, 40), (5, 61), (6, 100_000)]
    ratings = [
        (rating_id, "u", 1, 3, make_timestamp(minutes))
        for rating_id, minutes in rating_offsets
    ]
    ratings += [
        (7, "u", 1, None, make_timestamp(59)),
        (8, "u", 2, 3, make_timestamp(59)),
        (10, None, 1, 3, make_timestamp(59)),
    ]
    expected_matches = {-5000: 2, 0: 2, 10: 9, 30: 9, 59: 5, 50_000: 5, 50_100: 6}
    comments = [
        (minutes, "u", 1, make_timestamp(minutes)) for minutes in expected_matches
    ] + [
        (1, None, 1, make_timestamp(59)),
        (2, "u", 1, None),
        (3, "v", 1, make_timestamp(0)),
    ]
    matched_df = with_nearest_rating(
        local_frame(
            spark,
            comments,
            "doc_id BIGINT, user_no STRING, item_id BIGINT, posted_at TIMESTAMP_NTZ",
        ),
        local_frame(spark, ratings, schemas.TABLE_SCHEMAS["book_ratings"]),
    )
    assert collect_rows(matched_df, "doc_id", "rating_id") == sorted(
        {**expected_matches, 1: None, 2: None, 3: None}.items()
    )
