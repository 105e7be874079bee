"""Tests for the staged workflow and the command-line interface."""

import json
import statistics

import pytest

from starshelf import cli
from starshelf.operators.factor_model import ALSSettings
from starshelf.plans import conversion_sql, line_files_sql
from starshelf.plans.workflow import (
    STAGE_OUTPUTS,
    comments_to_top_items,
    sentiment_workflow,
)
from starshelf.sources import models
from starshelf.sources.outputs import Outputs
from tests import brute_force
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_user_vectors_optimal,
    append_table_file,
    collect_rows,
    collect_sql_rows,
    stopping_at,
    write_text,
)

TRAINING_RATINGS_SQL = (
    f"SELECT user_no, item_id, rating FROM ({conversion_sql.AUGMENTED_RATINGS})"
)


def test_workflow_resumes_and_rebuilds_only_stale_stages(spark, dirty_dir, output_dir):
    outputs = Outputs(spark, output_dir)

    def count_completed_runs():
        return [
            len(list(outputs.folder(name).newest_first()))
            for name in STAGE_OUTPUTS.values()
        ]

    with stopping_at("training_ratings"):
        comments_to_top_items(spark, dirty_dir, output_dir)
    top_items_df = comments_to_top_items(spark, dirty_dir, output_dir)
    comments_to_top_items(spark, dirty_dir, output_dir)
    assert count_completed_runs() == [1, 1, 1, 1]
    assert_matches_sql(
        outputs.read("training_ratings"), conversion_sql.AUGMENTED_RATINGS, dirty_dir
    )

    model = models.load_factor_model(outputs.folder("model"))
    user_factors = dict(collect_rows(model.users, "user_no", "features"))
    item_factors = dict(collect_rows(model.items, "item_id", "features"))
    assert_user_vectors_optimal(
        collect_sql_rows(TRAINING_RATINGS_SQL, dirty_dir), user_factors, item_factors
    )
    titles = dict(
        collect_sql_rows(
            f"SELECT item_id, title FROM ({line_files_sql.CATALOG})", dirty_dir
        )
    )
    assert_rows_equal(
        top_items_df,
        [
            (user, rank, item, score, titles.get(item))
            for user, features in user_factors.items()
            for rank, (item, score) in enumerate(
                brute_force.top_k_matches(features, item_factors, 300), 1
            )
        ],
    )

    comments_to_top_items(spark, dirty_dir, output_dir, stage="train")
    assert count_completed_runs() == [1, 1, 2, 1]
    comments_to_top_items(spark, dirty_dir, output_dir)
    assert count_completed_runs() == [1, 1, 2, 2]


def test_new_files_and_settings_rebuild_only_dependent_stages(
    spark, tmp_path, output_dir
):
    def run_and_get_versions(**options):
        comments_to_top_items(
            spark,
            str(tmp_path),
            output_dir,
            settings=ALSSettings(iterations=1),
            **options,
        )
        return [
            Outputs(spark, output_dir).folder(name).current().number
            for name in STAGE_OUTPUTS.values()
        ]

    for name, table in generate_dirty_tables().items():
        append_table_file(tmp_path, name, table)
    assert run_and_get_versions() == [1, 1, 1, 1]
    assert run_and_get_versions(length=3) == [1, 1, 1, 2]
    append_table_file(tmp_path, "rating_lines", [(10**6, "late.txt", "newcomer,100,5")])
    assert run_and_get_versions(length=3) == [1, 2, 2, 3]
    assert (
        Outputs(spark, output_dir)
        .read("top_items")
        .filter("user_no = 'newcomer'")
        .count()
        == 3
    )
    assert run_and_get_versions(length=3, converter="sentiment") == [2, 3, 3, 4]
    derived_df = Outputs(spark, output_dir).read("derived_ratings")
    assert_matches_sql(derived_df, conversion_sql.SENTIMENT_RATINGS, str(tmp_path))


def test_same_size_file_overwrite_triggers_rebuild_without_duplicates(
    spark, tmp_path, output_dir
):
    def run_with_rating_lines(*lines):
        write_text(tmp_path / "rating_lines" / "day.txt", *lines)
        result_df = sentiment_workflow(
            spark, str(tmp_path), output_dir, settings=ALSSettings(iterations=1)
        )
        return collect_rows(result_df, "user_no", "rating")

    append_table_file(tmp_path, "sentiment_terms", [("good", 0, 50), ("bad", 50, 0)])
    write_text(tmp_path / "comment_lines" / "unrated" / "day.txt", "eve##*##1##*##good")
    assert run_with_rating_lines("amy,1,1", "bob,2,4") == [
        ("amy", 1),
        ("bob", 4),
        ("eve", 5),
    ]
    assert run_with_rating_lines("amy,1,5", "zoe,2,4") == [
        ("amy", 5),
        ("eve", 5),
        ("zoe", 4),
    ]
    assert [
        Outputs(spark, output_dir).folder(name).current().number
        for name in STAGE_OUTPUTS.values()
    ] == [1, 2, 2, 2]


def test_sentiment_workflow_scores_and_ranks_every_training_rating(
    spark, small_dir, output_dir
):
    result_df = sentiment_workflow(spark, small_dir, output_dir)
    outputs = Outputs(spark, output_dir)
    model = models.load_factor_model(outputs.folder("model"))
    user_factors = dict(collect_rows(model.users, "user_no", "features"))
    item_factors = dict(collect_rows(model.items, "item_id", "features"))
    valid_lines_sql = line_files_sql.VALID_RATING_LINES
    explicit_rows = collect_sql_rows(
        f"SELECT line_id, user_no, item_id, rating FROM ({valid_lines_sql})", small_dir
    )
    derived_rows = collect_sql_rows(
        f"SELECT doc_id, user_no, item_id, rating FROM ({conversion_sql.SENTIMENT_RATINGS})",
        small_dir,
    )
    explicit_keys = {row[1:3] for row in explicit_rows}
    training_rows = [("explicit", *row) for row in explicit_rows] + [
        ("derived", *r) for r in derived_rows if r[1:3] not in explicit_keys
    ]
    assert_user_vectors_optimal(
        [row[2:] for row in training_rows], user_factors, item_factors
    )

    rankings = {
        user: brute_force.top_k_matches(features, item_factors, len(item_factors))
        for user, features in user_factors.items()
    }
    scores_and_ranks = {
        (user, item): (score, rank if rank <= 300 else None)
        for user, ranked_items in rankings.items()
        for rank, (item, score) in enumerate(ranked_items, 1)
    }
    assert_rows_equal(
        result_df, [(*row, *scores_and_ranks[row[2:4]]) for row in training_rows]
    )
    mse = statistics.fmean(
        (row[4] - scores_and_ranks[row[2:4]][0]) ** 2 for row in training_rows
    )
    assert mse < 0.6 * statistics.pvariance(row[4] for row in training_rows)
    report = outputs.folder("reports/sentiment_workflow").current().notes
    assert report == {
        "n_converted": len(derived_rows),
        "training_mse": pytest.approx(mse),
    }
    ((user, response),) = collect_rows(outputs.read("response"))
    assert [entry["bookId"] for entry in json.loads(response)] == [
        item for item, _ in rankings[user][:300]
    ]


def test_top_item_scores_fit_training_ratings(spark, small_dir):
    ratings = collect_sql_rows(TRAINING_RATINGS_SQL, small_dir)
    scores = {
        (user, item): score
        for user, _, item, score, _ in collect_rows(
            comments_to_top_items(spark, small_dir)
        )
    }
    mse = statistics.fmean(
        (rating - scores[user, item]) ** 2
        for user, item, rating in ratings
        if (user, item) in scores
    )
    assert mse < 0.6 * statistics.pvariance(rating for *_, rating in ratings)


def test_unknown_stage_or_missing_input_raises(spark, dirty_dir, output_dir):
    with pytest.raises(ValueError, match="Unknown stage"):
        comments_to_top_items(spark, dirty_dir, output_dir, stage="serve")
    with pytest.raises(FileNotFoundError, match="training_ratings"):
        comments_to_top_items(spark, dirty_dir, output_dir, stage="train")


def test_cli_passes_paths_and_settings(spark, dirty_dir, output_dir, tmp_path):
    options = [
        "--output-dir",
        output_dir,
        "--rank",
        "2",
        "--iterations",
        "1",
        "--result",
        str(tmp_path / "result"),
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(["train_and_save_model", dirty_dir, *options]),
    )
    assert (
        models.load_factor_model(
            Outputs(spark, output_dir).folder("model")
        ).settings.rank
        == 2
    )
    assert len(spark.read.parquet(str(tmp_path / "result")).first()["features"]) == 2


def test_cli_prints_result(spark, dirty_dir, capsys):
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["approx_error_quantiles", dirty_dir, "--percents", "25", "75"]
        ),
    )
    assert "| 75|" in capsys.readouterr().out
    assert "stream_trending_items" in cli.build_parser().format_help()
