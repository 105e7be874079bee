"""Test that ALS factors satisfy the normal equations and saved models survive interrupted writes."""

import statistics
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starshelf.operators import als, als_blocks
from starshelf.operators.factor_model import ALSSettings
from starshelf.operators.partitioning import task_count
from starshelf.plans import line_files_sql, rating_tables_sql, suggestions, training
from starshelf.session import local_frame
from starshelf.sources import models
from starshelf.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    assert_user_vectors_optimal,
    collect_rows,
    load_saved_vectors,
    collect_sql_rows,
    stopping_at,
    pad_vector,
    write_tables,
)

STORED_RATINGS_SQL = (
    f"SELECT user_no, item_id, rating FROM ({rating_tables_sql.COMPLETE_RATINGS})"
)
INGESTED_RATINGS_SQL = (
    f"SELECT user_no, item_id, rating FROM ({line_files_sql.VALID_RATING_LINES})"
)
RATINGS_SCHEMA = "user_no STRING, item_id BIGINT, rating INT"


def split_vectors_by_side(factor_rows):
    users = {
        entity: features for side, entity, *_, features in factor_rows if side == "user"
    }
    return users, {
        int(entity): features
        for side, entity, *_, features in factor_rows
        if side == "item"
    }


def mean_squared_error(ratings, users, items):
    return statistics.fmean(
        (rating - np.dot(users[user], items[item])) ** 2
        for user, item, rating in ratings
    )


@pytest.mark.parametrize(
    "job, source",
    [
        (training.train_and_save_model, INGESTED_RATINGS_SQL),
        (
            training.als_train,
            f"SELECT user_no, item_id, rating FROM ({rating_tables_sql.DISTINCT_RATINGS})",
        ),
    ],
    ids=["lines", "stored"],
)
def test_model_covers_every_key_and_fits_its_ratings(spark, medium_dir, job, source):
    ratings = collect_sql_rows(source, medium_dir)
    factor_rows = collect_rows(job(spark, medium_dir))
    counts = Counter(
        key
        for user, item, _ in ratings
        for key in (("user", user), ("item", str(item)))
    )
    assert [row[:3] for row in factor_rows] == sorted(
        (*key, n) for key, n in counts.items()
    )
    users, items = split_vectors_by_side(factor_rows)
    assert_user_vectors_optimal(ratings, users, items)
    assert mean_squared_error(ratings, users, items) < 0.6 * statistics.pvariance(
        rating for *_, rating in ratings
    )


def test_training_is_deterministic_and_failed_save_keeps_previous_model(
    spark, dirty_dir, small_dir, output_dir
):
    first_run = collect_rows(
        training.train_and_save_model(spark, dirty_dir, output_dir)
    )
    with stopping_at("model"):
        training.save_als_model(spark, small_dir, output_dir)
    assert split_vectors_by_side(
        collect_rows(training.load_als_model(spark, dirty_dir, f"{output_dir}/model"))
    ) == split_vectors_by_side(first_run)
    assert (
        collect_rows(training.train_and_save_model(spark, dirty_dir, output_dir))
        == first_run
    )


def test_saved_model_with_custom_rank_serves_recommendations(
    spark, dirty_dir, output_dir
):
    settings = ALSSettings(rank=3, iterations=2)
    users, items = split_vectors_by_side(
        collect_rows(
            training.train_and_save_model(spark, dirty_dir, output_dir, settings)
        )
    )
    assert (
        models.load_factor_model(Outputs(spark, output_dir).folder("model")).settings
        == settings
    )
    top_items_df = suggestions.top_items_for_user(
        spark, dirty_dir, "007", f"{output_dir}/model", length=5
    )
    expected = brute_force.top_k_matches(users["007"], items, 5)
    assert_rows_equal(
        top_items_df.drop("attrs"),
        [(rank, *match) for rank, match in enumerate(expected, 1)],
    )


def fit_and_collect_vectors(trainer, settings):
    model = trainer.fit(settings)
    return dict(collect_rows(model.users, "user_no", "features")), dict(
        collect_rows(model.items, "item_id", "features")
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_block_count_does_not_affect_model(spark, small_dir, implicit):
    ratings_df = local_frame(
        spark,
        [row for row in collect_sql_rows(STORED_RATINGS_SQL, small_dir) if row[2] > 0],
        RATINGS_SCHEMA,
    )
    with als.Trainer(ratings_df, n_blocks=1) as single_block, als.Trainer(
        ratings_df, n_blocks=13
    ) as multi_block:
        for expected, actual in zip(
            *(
                fit_and_collect_vectors(trainer, ALSSettings(implicit=implicit))
                for trainer in (single_block, multi_block)
            )
        ):
            assert expected.keys() == actual.keys()
            assert np.allclose(
                list(expected.values()), list(actual.values()), atol=1e-4
            )


def test_skewed_user_and_item_are_balanced_across_blocks(spark):
    ratings_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 997)) AS user_no",
        "if(id % 3 = 1, 7, id) AS item_id",
        "id % 50 AS rating",
    )
    with als.Trainer(ratings_df, n_blocks=16) as trainer:
        for block_col in ("user_block", "item_block"):
            assert (
                max(
                    n for _, n in collect_rows(trainer.dealt.groupBy(block_col).count())
                )
                < 1.5 * 30_000 / 16
            )


def make_ratings_with_few_items(spark, n_ratings):
    return spark.range(n_ratings).selectExpr(
        "string(id div 10) AS user_no",
        "bigint(pmod(hash(id), 40)) AS item_id",
        "1 + pmod(hash(-id), 5) AS rating",
    )


def test_message_size_does_not_grow_with_users_of_popular_items(spark):
    def measure_message_bytes(n_ratings):
        with als.Trainer(
            make_ratings_with_few_items(spark, n_ratings), n_blocks=4
        ) as trainer:
            with mock.patch.object(
                trainer, "_solve", wraps=trainer._solve
            ) as solve_spy:
                trainer.fit(ALSSettings(iterations=2))
            messages = collect_rows(
                solve_spy.call_args_list[2].args[1], *als_blocks.PAYLOAD_FIELDS
            )
        return sum(len(payload) for message in messages for payload in message)

    assert 0 < measure_message_bytes(80_000) <= measure_message_bytes(8000)


def test_large_block_is_serialized_in_bounded_pages(spark):
    with als.Trainer(
        make_ratings_with_few_items(spark, 600_000), n_blocks=1
    ) as trainer:
        pages = als_blocks._deserialize_pages(trainer._user_blocks.toArrow())
    assert sum(page.ratings.copies.sum() for page in pages) == 600_000
    assert max(len(page.ratings.values) for page in pages) < 220_000


@pytest.mark.parametrize("implicit", [False, True])
def test_paging_and_popular_item_preaggregation_do_not_affect_model(
    spark, monkeypatch, implicit
):
    ratings_df = spark.range(6000).selectExpr(
        "if(id % 4 = 0, 'guest', string(id % 301)) AS user_no",
        "bigint(if(id % 3 = 0, 10 + id % 211, id % 8)) AS item_id",
        "1 + pmod(hash(id), 5) AS rating",
    )

    def fit_model(page_size, popular_threshold):
        monkeypatch.setattr(als, "PAGE_RATINGS", page_size)
        monkeypatch.setattr(als, "POPULAR_RATINGS_PER_BLOCK", popular_threshold)
        with als.Trainer(ratings_df, n_blocks=3) as trainer:
            return fit_and_collect_vectors(
                trainer, ALSSettings(rank=4, iterations=3, implicit=implicit)
            )

    for expected, actual in zip(
        fit_model(page_size=6000, popular_threshold=6000),
        fit_model(page_size=300, popular_threshold=32),
    ):
        assert expected.keys() == actual.keys()
        assert np.allclose(list(expected.values()), list(actual.values()), atol=1e-5)


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_deserialization_is_zero_copy():
    item_ids = np.arange(100_000)
    zeros = np.zeros_like(item_ids)
    page = {
        "block": zeros,
        "page": zeros,
        "key": item_ids // 50,
        "is_split": zeros > 0,
        "partner": item_ids,
    }
    page |= {
        "partner_block": item_ids % 7,
        "rating": item_ids % 5 + 1,
        "n": zeros + 1,
        "is_summed": zeros == 0,
    }
    serialized = als_blocks.pack(pa.table(page))
    (deserialized,), peak_bytes = measure_peak_memory(
        lambda: als_blocks._deserialize_pages(serialized)
    )
    assert np.array_equal(deserialized.popular, item_ids) and np.array_equal(
        deserialized.ratings.values, page["rating"]
    )
    assert np.shares_memory(
        deserialized.popular,
        np.frombuffer(serialized["arrays"].chunk(0).buffers()[2], np.uint8),
    )
    assert peak_bytes < serialized.nbytes / 10


def test_popular_item_sums_are_serialized_and_aggregated_without_extra_copy():
    item_ids = np.arange(1000)
    sums = np.ones((1000, 66))
    n_messages = 40
    messages = [(0, {"popular_keys": item_ids, "popular_sums": sums})] * n_messages
    als_blocks._serialize_messages(0, messages[:1])
    serialized, serialize_peak = measure_peak_memory(
        lambda: als_blocks._serialize_messages(0, messages)
    )
    (keys, totals, _), aggregate_peak = measure_peak_memory(
        lambda: als_blocks._aggregate_popular_sums(serialized, ALSSettings())
    )
    assert np.array_equal(keys, item_ids) and np.array_equal(totals, n_messages * sums)
    assert max(serialize_peak, aggregate_peak) < serialized.nbytes / 4


def test_factor_messages_are_deserialized_with_single_copy():
    user_ids = np.random.default_rng(1).permutation(200_000)
    vectors = np.arange(10 * len(user_ids), dtype=np.float32).reshape(-1, 10)
    messages = [
        (0, {"keys": chunk, "vectors": vectors[chunk]})
        for chunk in np.split(user_ids, 40)
    ]
    serialized = als_blocks._serialize_messages(0, messages)
    als_blocks._read_factor_messages(serialized[:1], ALSSettings())
    (keys, deserialized, _), peak_bytes = measure_peak_memory(
        lambda: als_blocks._read_factor_messages(serialized, ALSSettings())
    )
    assert np.array_equal(keys, np.sort(user_ids)) and np.array_equal(
        deserialized, vectors
    )
    assert peak_bytes < 1.25 * serialized.nbytes


@pytest.mark.parametrize(
    "side, user, item",
    [("user", "id", "id % 5"), ("item", "id % 300", "id")],
    ids=["users", "books"],
)
def test_high_cardinality_keys_use_more_blocks_without_affecting_model(
    spark, monkeypatch, side, user, item
):
    ids_df = spark.range(1500 * spark.sparkContext.defaultParallelism)
    settings = ALSSettings(rank=3, iterations=2)
    ratings_df = ids_df.selectExpr(
        f"string({user}) AS user_no",
        f"{item} AS item_id",
        "1 + pmod(hash(id), 5) AS rating",
    )
    with als.Trainer(ratings_df) as trainer:
        baseline = fit_and_collect_vectors(trainer, settings)
    monkeypatch.setattr(als, "MAX_BLOCK_KEYS", 500)
    with als.Trainer(ratings_df) as trainer:
        assert (
            max(
                n
                for _, n in collect_rows(
                    trainer.dealt.groupBy(f"{side}_block").agg(F.count_distinct(side))
                )
            )
            < 600
        )
        for actual, expected in zip(
            fit_and_collect_vectors(trainer, settings), baseline
        ):
            assert actual.keys() == expected.keys()
            assert np.allclose(
                list(actual.values()), list(expected.values()), atol=1e-5
            )


def test_aggregation_task_count_scales_with_rating_count(spark, monkeypatch):
    n_ratings = 300 * task_count(spark)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    ratings_df = spark.range(n_ratings).selectExpr(
        "string(id div 9) AS user_no", "id % 8 AS item_id", "3 AS rating"
    )
    with als.Trainer(ratings_df, n_blocks=2) as trainer:
        expected = collect_rows(trainer.dealt)
    monkeypatch.setattr(als, "RATINGS_PER_TASK", 100)
    with als.Trainer(ratings_df, n_blocks=2) as trainer:
        assert collect_rows(trainer.dealt) == expected
        assert (
            max(
                n
                for _, n in collect_rows(
                    trainer.dealt.groupBy(F.input_file_name()).count()
                )
            )
            < 200
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


@pytest.mark.parametrize("n_blocks", [30, 1], ids=["split keys", "one block"])
def test_explicit_and_implicit_models_satisfy_normal_equations(
    spark, dirty_dir, n_blocks
):
    ratings = [
        row for row in collect_sql_rows(INGESTED_RATINGS_SQL, dirty_dir) if row[2] > 0
    ]
    settings = ALSSettings(rank=4, iterations=2)
    with als.Trainer(local_frame(spark, ratings, RATINGS_SCHEMA), n_blocks) as trainer:
        assert_user_vectors_optimal(
            ratings, *fit_and_collect_vectors(trainer, settings)
        )
        users, items = fit_and_collect_vectors(
            trainer, replace(settings, implicit=True)
        )
    item_factors = np.array(list(items.values()))
    for user, features in users.items():
        rated_factors, confidence = map(
            np.array,
            zip(
                *(
                    (items[item], rating)
                    for rater, item, rating in ratings
                    if rater == user
                )
            ),
        )
        normal_matrix = (
            item_factors.T @ item_factors
            + (rated_factors.T * confidence) @ rated_factors
            + 0.1 * len(rated_factors) * np.eye(4)
        )
        assert np.linalg.solve(
            normal_matrix, (1 + confidence) @ rated_factors
        ) == pytest.approx(features, abs=1e-4)


def test_fold_in_adds_new_users_and_items_and_preserves_existing_vectors(
    spark, dirty_dir, output_dir
):
    ratings = collect_sql_rows(STORED_RATINGS_SQL, dirty_dir)
    users, items = load_saved_vectors(dirty_dir)
    new_users = brute_force.solve_ridge_vectors(
        (row for row in ratings if row[0] not in users), items
    )
    new_items = brute_force.solve_ridge_vectors(
        (row for row in brute_force.key_by_item(ratings) if row[0] not in items), users
    )
    assert new_users and new_items
    assert_rows_equal(
        training.fold_in_newcomers(spark, dirty_dir, output_dir),
        brute_force.to_side_rows(new_users, new_items),
    )

    model = models.load_factor_model(Outputs(spark, output_dir).folder("model"))
    user_rows = collect_rows(model.users)
    assert user_rows[: len(users)] == collect_sql_rows(
        "SELECT * FROM user_factors", dirty_dir
    )
    assert [user for _, user, _ in user_rows[len(users) :]] == sorted(new_users)
    assert_rows_equal(
        model.items,
        [
            *items.items(),
            *((item, features) for item, (_, features) in new_items.items()),
        ],
    )


def test_warm_start_resumes_from_last_checkpointed_iteration(
    spark, dirty_dir, output_dir
):
    ratings = collect_sql_rows(STORED_RATINGS_SQL, dirty_dir)
    items, expected_mse = {
        item: (0, features)
        for item, features in load_saved_vectors(dirty_dir)[1].items()
    }, []
    for _ in range(3):
        users = brute_force.solve_ridge_vectors(
            ratings, {item: features for item, (_, features) in items.items()}
        )
        user_vectors = {user: features for user, (_, features) in users.items()}
        items |= brute_force.solve_ridge_vectors(
            brute_force.key_by_item(ratings), user_vectors
        )
        expected_mse.append(
            mean_squared_error(
                ratings,
                user_vectors,
                {item: features for item, (_, features) in items.items()},
            )
        )

    outputs = Outputs(spark, output_dir)
    with stopping_at("warm_start_sweeps", after_successes=2):
        training.als_warm_start(spark, dirty_dir, output_dir)
    assert outputs.folder("model").latest() is None
    assert_rows_equal(
        training.als_warm_start(spark, dirty_dir, output_dir),
        brute_force.to_side_rows(users, items),
    )
    assert len(list(outputs.folder("warm_start_sweeps").newest_first())) == 3
    assert outputs.folder("reports/als_warm_start").current().notes[
        "training_mse"
    ] == pytest.approx(expected_mse)


def test_candidate_is_promoted_if_holdout_mse_improves(spark, medium_dir, output_dir):
    latest_lines_sql = f"SELECT user_no, item_id, max(line_id) AS last FROM ({line_files_sql.VALID_RATING_LINES}) GROUP BY ALL"
    merged_sql = f"({rating_tables_sql.MERGED_RATINGS}) LEFT JOIN ({latest_lines_sql}) USING (user_no, item_id)"
    holdout_rows, train_rows = (
        collect_sql_rows(
            f"SELECT user_no, item_id, rating FROM {merged_sql} WHERE (last % 5 = 0) IS {truth_value}",
            medium_dir,
        )
        for truth_value in ("TRUE", "NOT TRUE")
    )
    result_df = training.retrain_and_promote(spark, medium_dir, output_dir)
    baseline = load_saved_vectors(medium_dir)
    candidate = split_vectors_by_side(
        collect_rows(
            training.load_als_model(spark, "", f"{output_dir}/candidate_model")
        )
    )
    assert_user_vectors_optimal(train_rows, *candidate)

    def predict(user, item, users, items):
        return (
            float(np.dot(users[user], items[item]))
            if user in users and item in items
            else None
        )

    scored_by_both = [
        row
        for row in holdout_rows
        if None not in (predict(*row[:2], *baseline), predict(*row[:2], *candidate))
    ]
    promoted = mean_squared_error(scored_by_both, *candidate) < mean_squared_error(
        scored_by_both, *baseline
    )
    assert_rows_equal(
        result_df,
        [
            (
                *row,
                predict(*row[:2], *baseline),
                predict(*row[:2], *candidate),
                promoted,
            )
            for row in holdout_rows
        ],
    )
    assert split_vectors_by_side(
        collect_rows(training.load_als_model(spark, "", f"{output_dir}/model"))
    ) == (candidate if promoted else baseline)
    scored_rows = [
        row for row in holdout_rows if predict(*row[:2], *candidate) is not None
    ]
    train_mean = statistics.fmean(row[2] for row in train_rows)
    assert mean_squared_error(scored_rows, *candidate) <= 0.8 * statistics.fmean(
        (row[2] - train_mean) ** 2 for row in scored_rows
    )


@pytest.mark.parametrize("old_score, promoted", [(4, False), (-9, True)])
def test_serving_model_is_replaced_atomically_and_only_by_better_model(
    spark, tmp_path, output_dir, old_score, promoted
):
    input_dir = write_tables(
        tmp_path,
        rating_lines=[
            (1, "f", "amy,1,4"),
            (2, "f", "bob,1,4"),
            (3, "f", "bob,2,4"),
            (5, "f", "amy,2,4"),
        ],
        user_factors=[(0, "amy", pad_vector(old_score))],
        item_factors=[(2, pad_vector(1))],
    )

    def get_serving_model_users():
        return sorted(
            split_vectors_by_side(
                collect_rows(
                    training.load_als_model(spark, input_dir, f"{output_dir}/model")
                )
            )[0]
        )

    if promoted:
        with stopping_at("model", after_successes=1):
            training.retrain_and_promote(
                spark, input_dir, output_dir, ALSSettings(iterations=2)
            )
        assert get_serving_model_users() == ["amy"]
    result_df = training.retrain_and_promote(
        spark, input_dir, output_dir, ALSSettings(iterations=2)
    )
    assert collect_rows(result_df, "promoted") == [(promoted,)]
    assert get_serving_model_users() == (["amy", "bob"] if promoted else ["amy"])
