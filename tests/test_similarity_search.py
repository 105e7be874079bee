"""Tests comparing vector search (broadcast and cell index) and Jaccard search (blocks and hubs) with brute force."""

import random
from unittest import mock

import numpy as np
import pytest

from starshelf.operators import (
    overlap_matrix,
    set_similarity,
    vector_cells,
    vector_search,
)
from starshelf.session import local_frame
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "cells"]
)
@pytest.mark.parametrize("k, with_exclusions", [(7, False), (7, True), (500, True)])
def test_vector_search_is_exact(
    spark, monkeypatch, session_settings, k, with_exclusions
):
    monkeypatch.setattr(vector_cells, "CANDIDATES_PER_SLICE", 16)
    monkeypatch.setattr(vector_cells, "QUERIES_PER_LANE", 8)
    rng = random.Random(k)

    def make_quantized_vector():
        return [rng.randrange(-4, 5) / 2 for _ in range(3)]

    keys = ["", "𠮷", "ｚ", *map(str, range(300))]
    candidates = {
        key: [1.0, 2.0, 0.0] if n % 3 == 0 else make_quantized_vector()
        for n, key in enumerate(keys)
    }
    queries = {0: [0.0, 0.0, 0.0]} | {n: make_quantized_vector() for n in range(1, 40)}
    exclusions = {(1, key) for key in keys} | {
        (n, key) for n in range(30, 50) for key in rng.sample([*keys, "unknown"], 200)
    }
    exclusions = exclusions if with_exclusions else set()
    expected = []
    for query, features in queries.items():
        top_matches = brute_force.top_k_matches(
            features,
            {c: v for c, v in candidates.items() if (query, c) not in exclusions},
            k,
        )
        expected.append(
            (
                query,
                [key for key, _ in top_matches],
                [score for _, score in top_matches],
            )
        )

    with settings(spark, session_settings):
        result_df = vector_search.search(
            local_frame(spark, queries.items(), "query BIGINT, features ARRAY<FLOAT>"),
            local_frame(
                spark, candidates.items(), "candidate STRING, features ARRAY<FLOAT>"
            ),
            width=3,
            k=k,
            exclude=(
                local_frame(spark, exclusions, "query BIGINT, candidate STRING")
                if exclusions
                else None
            ),
        )
        assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("min_shared", [1, 2])
@pytest.mark.parametrize(
    "block_size, max_hubs",
    [(8, 0), (8, 3), (8, 10), (overlap_matrix.BOOKS_PER_BLOCK, 10)],
)
def test_jaccard_search_is_exact_with_hubs_and_blocks(
    spark, monkeypatch, min_shared, block_size, max_hubs
):
    monkeypatch.setattr(overlap_matrix, "BOOKS_PER_BLOCK", block_size)
    monkeypatch.setattr(set_similarity, "MAX_HUBS", max_hubs)
    rng = random.Random(max_hubs)
    token_sets = {
        item: {str(token) for token in range(150) if rng.random() < 0.9 / (token + 1)}
        for item in range(-20, 200)
    }
    item_tokens = [
        (item, token) for item, tokens in token_sets.items() for token in tokens
    ]
    item_tokens += item_tokens[::3]
    result_df = set_similarity.top_k_by_jaccard(
        local_frame(spark, item_tokens, "item_id BIGINT, token STRING"), 4, min_shared
    )
    assert_rows_equal(result_df, brute_force.top_k_jaccard(token_sets, 4, min_shared))


def test_jaccard_search_prunes_tiles_by_set_size(spark, monkeypatch):
    monkeypatch.setattr(overlap_matrix, "BOOKS_PER_BLOCK", 8)
    token_sets = {
        item: {str(token) for token in range(20 + 3 * item)} for item in range(64)
    }
    item_tokens = [
        (item, token) for item, tokens in token_sets.items() for token in tokens
    ]
    with mock.patch.object(
        overlap_matrix, "_best_in_tiles", wraps=overlap_matrix._best_in_tiles
    ) as best_in_tiles_spy:
        result_df = set_similarity.top_k_by_jaccard(
            local_frame(spark, item_tokens, "item_id BIGINT, token STRING"), k=2
        )
    assert_rows_equal(result_df, brute_force.top_k_jaccard(token_sets, 2, 1))
    tile_dfs = [call.args[0] for call in best_in_tiles_spy.call_args_list]
    searched_tiles = {
        tuple(tile)
        for df in tile_dfs
        for tile in df.select(overlap_matrix.TILE_KEYS).collect()
    }
    assert searched_tiles == {
        (block, other)
        for block in range(8)
        for other in range(8)
        if abs(block - other) <= 1
    }


def test_approximate_search_uses_index_at_any_size_and_finds_top_match(spark):
    rng = random.Random(1)
    queries, candidates = (
        {n: [rng.gauss() for _ in range(6)] for n in range(size)}
        for size in (200, 2000)
    )
    result_df = vector_search.search(
        local_frame(spark, queries.items(), "query BIGINT, features ARRAY<DOUBLE>"),
        local_frame(
            spark, candidates.items(), "candidate BIGINT, features ARRAY<DOUBLE>"
        ),
        width=6,
        k=10,
        shortcut=vector_search.ApproxSearchConfig(recall=0.01),
    )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(result_df)
    expected = [
        (query, brute_force.top_k_matches(features, candidates, 1)[0][0], 10)
        for query, features in queries.items()
    ]
    assert_rows_equal(
        result_df.selectExpr("query", "matches[0]", "size(matches)"), expected
    )


def make_user_vectors_and_cosines(spark, n_users):
    user_vectors = np.random.default_rng(1).normal(size=(n_users, 10))
    unit_vectors = user_vectors / np.linalg.norm(user_vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(cosines, -np.inf)
    return (
        local_frame(
            spark, enumerate(user_vectors.tolist()), "id BIGINT, features ARRAY<DOUBLE>"
        ),
        cosines,
    )


def test_approximate_cosine_search_has_high_recall_and_probes_few_cells(spark):
    users_df, cosines = make_user_vectors_and_cosines(spark, 4096)
    index_cls = vector_cells.CellIndex
    with mock.patch.object(
        index_cls, "_search", autospec=True, side_effect=index_cls._search
    ) as search_spy:
        actual = collect_rows(
            vector_search.nearest_by_cosine(
                users_df, "id", 10, 10, vector_search.ApproxSearchConfig(recall=0.95)
            )
        )
    assert search_spy.call_args.args[1].count() < 12 * 4096
    tenth_best = np.sort(cosines, axis=1)[:, -10]
    assert (
        np.mean(
            [cosines[user, matches] >= tenth_best[user] for user, matches, _ in actual]
        )
        > 0.94
    )


def test_cosine_search_with_cell_index_is_exact(spark):
    users_df, cosines = make_user_vectors_and_cosines(spark, 1500)
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_rows(
            vector_search.nearest_by_cosine(users_df, "id", 10, 3), "query", "matches"
        )
    assert actual == list(
        enumerate(np.argsort(-cosines, axis=1, kind="stable")[:, :3].tolist())
    )


@pytest.mark.parametrize("k", [2, 40])
def test_small_query_set_scans_candidates_without_building_index(spark, k):
    rng = random.Random(k)
    candidates = {
        key: [rng.randrange(-4, 5) / 2 for _ in range(3)]
        for key in ["", "𠮷", "ｚ", *map(str, range(4000))]
    }
    queries = {0: [0.0, 0.0, 0.0]} | {
        n: [rng.randrange(-4, 5) / 2 for _ in range(3)] for n in range(1, 12)
    }
    exclusions = [(1, key) for key in candidates]
    exclusions += [
        (n, key) for n in range(6, 15) for key in rng.sample([*candidates], 900)
    ]
    expected = []
    for query, features in queries.items():
        allowed_keys = candidates.keys() - {key for n, key in exclusions if n == query}
        top_matches = brute_force.top_k_matches(
            features, {key: candidates[key] for key in allowed_keys}, k
        )
        expected.append(
            (
                query,
                [key for key, _ in top_matches],
                [score for _, score in top_matches],
            )
        )

    small_batch_conf = {
        vector_search.BROADCAST_CONF_KEY: "10000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "90",
    }
    with settings(spark, small_batch_conf), mock.patch.object(
        vector_cells.CellIndex, "build"
    ) as build_mock:
        result_df = vector_search.search(
            local_frame(spark, queries.items(), "query BIGINT, features ARRAY<FLOAT>"),
            local_frame(
                spark, candidates.items(), "candidate STRING, features ARRAY<FLOAT>"
            ),
            width=3,
            k=k,
            exclude=local_frame(
                spark, exclusions * 2, "query BIGINT, candidate STRING"
            ),
        )
        assert not build_mock.called
        assert_rows_equal(result_df, expected)


def test_overlap_counts_of_any_size_are_summed_across_tasks(spark):
    reader_counts = {1: 600_000, 2: 540_000, 3: 3000, 4: 30}
    books_df = local_frame(
        spark, reader_counts.items(), "item_id BIGINT, n_readers BIGINT"
    )
    result_df = set_similarity.top_k_by_jaccard(
        books_df.selectExpr("item_id", "explode(sequence(1, n_readers)) AS token"), k=1
    )
    assert_rows_equal(
        result_df,
        [
            (1, 1, 2, 540_000, 0.9),
            (2, 1, 1, 540_000, 0.9),
            (3, 1, 4, 30, 0.01),
            (4, 1, 3, 30, 0.01),
        ],
    )


def test_tokens_shared_by_all_books_do_not_cause_pair_explosion(spark):
    """A self-join on these two reader tokens would produce forty billion book pairs."""
    books_df = spark.range(200_000).withColumnRenamed("id", "item_id")
    item_tokens_df = books_df.selectExpr(
        "item_id", "explode(array('guest', 'crawler')) AS token"
    )
    result_df = set_similarity.top_k_by_jaccard(item_tokens_df, k=2, min_shared=2)
    assert_rows_equal(
        result_df.groupBy("rank", "other_id", "n_shared", "jaccard").count(),
        [
            (1, 0, 2, 1.0, 199_999),
            (1, 1, 2, 1.0, 1),
            (2, 1, 2, 1.0, 199_998),
            (2, 2, 2, 1.0, 2),
        ],
    )
