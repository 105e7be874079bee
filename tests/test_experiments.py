"""Check that models beat the global-mean baseline on a time-based train/test split."""

import statistics

import pytest

from starshelf.operators.factor_model import ALSSettings
from starshelf.plans import experiments, rating_tables_sql
from starshelf.sources import models
from starshelf.sources.outputs import Outputs
from tests.dirty_data import generate_dirty_tables
from tests.support import collect_rows, collect_sql_rows, write_tables

IS_AFTER_CUTOFF = "coalesce(rated_at >= TIMESTAMP '2024-09-01', false)"
TRAIN_SET_SQL = (
    f"SELECT * FROM ({rating_tables_sql.DISTINCT_RATINGS}) WHERE NOT {IS_AFTER_CUTOFF}"
)
TEST_SET_SQL = f"""
SELECT rating_id, rating,
       user_no IN (SELECT user_no FROM ({TRAIN_SET_SQL})) AND item_id IN (SELECT item_id FROM ({TRAIN_SET_SQL}))
FROM ({rating_tables_sql.DISTINCT_RATINGS}) WHERE {IS_AFTER_CUTOFF}"""


@pytest.fixture(scope="module")
def split(medium_dir):
    """Return the training row count, the test row count excluding cold starts, and the global-mean baseline MSE."""
    [(n_train, mean)] = collect_sql_rows(
        f"SELECT count(*), avg(rating) FROM ({TRAIN_SET_SQL})", medium_dir
    )
    test_ratings = [
        rating
        for _, rating, is_known in collect_sql_rows(TEST_SET_SQL, medium_dir)
        if is_known
    ]
    return (
        n_train,
        len(test_ratings),
        statistics.fmean((rating - mean) ** 2 for rating in test_ratings),
    )


def test_holdout_beats_mean_baseline(spark, medium_dir, output_dir, split):
    predictions = collect_rows(experiments.als_holdout(spark, medium_dir, output_dir))
    assert [row[:3] for row in predictions] == collect_sql_rows(
        TEST_SET_SQL, medium_dir
    )
    mse = statistics.fmean(
        (rating - prediction) ** 2
        for _, rating, is_known, prediction in predictions
        if is_known
    )
    assert mse <= 0.9 * split[2]
    report = Outputs(spark, output_dir).folder("reports/als_holdout").current().notes
    assert report["train_mse"] < report["test_mse"] == pytest.approx(mse)


def test_holdout_ratings_do_not_leak_into_predictions(spark, dirty_dir, tmp_path):
    test_ids = {
        rating_id for rating_id, _, _ in collect_sql_rows(TEST_SET_SQL, dirty_dir)
    }
    perturbed_ratings = [
        (rating_id, user, item, 1 if rating_id in test_ids else rating, rated_at)
        for rating_id, user, item, rating, rated_at in generate_dirty_tables()[
            "book_ratings"
        ]
    ]
    original_predictions, perturbed_predictions = (
        collect_rows(
            experiments.als_holdout(
                spark, data_dir, settings=ALSSettings(iterations=2)
            ).drop("rating")
        )
        for data_dir in (
            dirty_dir,
            write_tables(tmp_path, book_ratings=perturbed_ratings),
        )
    )
    assert original_predictions == perturbed_predictions


def test_grid_search_saves_best_model(spark, medium_dir, output_dir, split):
    grid = (
        experiments.als_grid_search(spark, medium_dir, output_dir)
        .orderBy("n_factors", "reg")
        .collect()
    )
    assert [(row.n_factors, str(row.reg)) for row in grid] == [
        (n_factors, reg)
        for n_factors in (5, 10, 20)
        for reg in ("0.03", "0.10", "0.30")
    ]
    assert all(
        (row.n_train, row.n_test, row.baseline_mse) == pytest.approx(split)
        for row in grid
    )
    assert all(
        a.train_mse < b.train_mse
        for a, b in zip(grid, grid[1:])
        if a.n_factors == b.n_factors
    )
    [best] = [row for row in grid if row.is_best]
    assert best.test_mse == min(row.test_mse for row in grid) <= 0.9 * best.baseline_mse
    saved_model = models.load_factor_model(Outputs(spark, output_dir).folder("model"))
    assert saved_model.settings == ALSSettings(rank=best.n_factors, reg=float(best.reg))
    assert len(saved_model.users.first()["features"]) == best.n_factors


def test_augmentation_variants_use_same_test_set(spark, medium_dir, output_dir, split):
    n_train, n_test, baseline_mse = split
    [(n_derived,)] = collect_sql_rows(
        f"""SELECT count(*) FROM book_comments ANTI JOIN ({TRAIN_SET_SQL}) USING (user_no, item_id)
        WHERE stars IS NULL AND user_no IS NOT NULL AND item_id IS NOT NULL AND posted_at < TIMESTAMP '2024-09-01'""",
        medium_dir,
    )
    variants = collect_rows(
        experiments.augmentation_lift(spark, medium_dir, output_dir)
    )
    derived_counts = {"explicit": 0, "nb": n_derived, "sentiment": n_derived}
    assert [row[:4] for row in variants] == [
        (variant, n_train, n, n_test) for variant, n in derived_counts.items()
    ]
    for variant, *_, mse in variants:
        stored_rows = collect_rows(
            Outputs(spark, output_dir).read(f"test_predictions/{variant}"),
            "rating",
            "prediction",
        )
        assert mse == pytest.approx(
            statistics.fmean(
                (rating - prediction) ** 2 for rating, prediction in stored_rows
            )
        )
        assert mse <= (0.9 if variant == "explicit" else 1.1) * baseline_mse
