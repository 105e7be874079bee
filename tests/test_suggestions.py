"""Test recommendations, request responses and nearest neighbours against brute-force results."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from starshelf.operators import explanations
from starshelf.plans import (
    line_files_sql,
    neighbours,
    rating_tables_sql,
    suggestions,
    suggestions_sql,
)
from starshelf.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    load_saved_vectors,
    collect_sql_rows,
    pad_vector,
    write_tables,
)

INTERACTIONS_SQL = """
SELECT user_no, item_id, coalesce(rated_at >= TIMESTAMP '2024-09-01', false)
FROM (SELECT user_no, item_id, rated_at FROM book_ratings UNION SELECT user_no, item_id, posted_at FROM book_comments)
WHERE user_no IS NOT NULL AND item_id IS NOT NULL"""


def collect_ranked_lists(df):
    """Return the ``(match, score)`` pairs for each key.

    Asserts that ranks are consecutive and that matches are unique and ordered by descending score, then by match.
    """
    ranked_lists = defaultdict(list)
    for key, rank, match, score in collect_rows(df):
        ranked_lists[key].append((match, score))
        assert rank == len(ranked_lists[key])
    assert all(
        matches
        == sorted(dict(matches).items(), key=lambda entry: (-entry[1], entry[0]))
        for matches in ranked_lists.values()
    )
    return ranked_lists


def expected_response(features, items):
    return [
        {"bookId": item, "score": score}
        for item, score in brute_force.top_k_matches(features, items, 300)
    ]


def test_every_request_is_answered_or_quarantined(spark, dirty_dir, output_dir):
    users, items = load_saved_vectors(dirty_dir)
    requests = collect_sql_rows(
        "SELECT DISTINCT request_id, user_no FROM user_requests", dirty_dir
    )
    answers = collect_rows(suggestions.answer_requests(spark, dirty_dir, output_dir))
    assert [row[:2] for row in answers] == [
        request for request in requests if request[1] in users
    ]
    for _, user, item_ids, response in answers:
        assert json.loads(response) == expected_response(users[user], items)
        assert item_ids == [entry["bookId"] for entry in json.loads(response)]
    assert collect_rows(
        Outputs(spark, output_dir).folder("answers").current().table("set_aside"),
        "request_id",
        "reason",
    ) == [
        (request, "null_user" if user is None else "unknown_user")
        for request, user in requests
        if user not in users
    ]


def test_top_items_json_covers_every_user(spark, dirty_dir):
    users, items = load_saved_vectors(dirty_dir)
    actual = {
        user: json.loads(response)
        for user, response in collect_rows(suggestions.top_items_json(spark, dirty_dir))
    }
    assert actual == {
        user: expected_response(features, items) for user, features in users.items()
    }


def test_unknown_user_returns_no_rows_and_empty_catalog_returns_empty_lists(
    spark, dirty_dir, tmp_path
):
    assert suggestions.top_items_for_user(spark, dirty_dir, "GUEST").isEmpty()
    empty_catalog_dir = write_tables(
        tmp_path, user_factors=[(1, "u", pad_vector(1))], user_requests=[(9, "u", None)]
    )
    assert collect_rows(suggestions.answer_requests(spark, empty_catalog_dir)) == [
        (9, "u", [], "[]")
    ]


def test_refresh_updates_recommendations_only_for_active_users(
    spark, dirty_dir, output_dir
):
    users, items = load_saved_vectors(dirty_dir)
    ingested_ratings, stored_ratings = (
        collect_sql_rows(f"SELECT user_no, item_id, rating FROM ({source})", dirty_dir)
        for source in (
            line_files_sql.VALID_RATING_LINES,
            rating_tables_sql.COMPLETE_RATINGS,
        )
    )
    active_users = {user for user, item, _ in ingested_ratings if item in items}
    refitted = brute_force.solve_ridge_vectors(
        (row for row in ingested_ratings + stored_ratings if row[0] in active_users),
        items,
    )
    users |= {user: features for user, (_, features) in refitted.items()}
    expected = [
        (
            user,
            user in active_users,
            [
                item
                for item, _ in brute_force.top_k_matches(
                    features, items, 300, decimals=9
                )
            ],
        )
        for user, features in users.items()
    ]
    assert active_users < set(users)
    for _ in range(2):
        assert_rows_equal(
            suggestions.refresh_top_items(spark, dirty_dir, output_dir), expected
        )


def test_implicit_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, medium_dir
):
    seen_items, holdout = defaultdict(set), set()
    for user, item, is_holdout in collect_sql_rows(INTERACTIONS_SQL, medium_dir):
        holdout.add((user, item)) if is_holdout else seen_items[user].add(item)
    users_per_item = Counter(item for items in seen_items.values() for item in items)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    ranked_lists = collect_ranked_lists(
        suggestions.implicit_top_items(spark, medium_dir)
    )
    assert {
        user: len(matches) for user, matches in ranked_lists.items()
    } == dict.fromkeys(seen_items, 10)
    recommended = {
        (user, item) for user, matches in ranked_lists.items() for item, _ in matches
    }
    assert all(
        item in users_per_item and item not in seen_items[user]
        for user, item in recommended
    )
    baseline = {
        (user, item)
        for user in seen_items
        for item in [book for book in popular_items if book not in seen_items[user]][
            :10
        ]
    }
    assert len(recommended & holdout) >= 1.25 * len(baseline & holdout)


def count_top_10_hits(ranked_lists, queries, candidates, allow_self):
    """Yield, for each query, how many of its 10 matches score at least as high as the exact 10th-best match."""
    positions = {key: position for position, key in enumerate(candidates)}
    all_scores = (
        np.array(list(queries.values())) @ np.array(list(candidates.values())).T
    )
    assert ranked_lists.keys() == queries.keys()
    for key, scores in zip(queries, all_scores):
        if not allow_self:
            scores[positions[key]] = -np.inf
        match_scores = scores[[positions[match] for match, _ in ranked_lists[key]]]
        assert len(match_scores) == 10 and [
            score for _, score in ranked_lists[key]
        ] == pytest.approx(match_scores, abs=1e-9)
        yield (match_scores >= np.sort(scores)[-10] - 1e-9).sum()


@pytest.fixture(params=["small_dir", "medium_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_top_items_has_high_recall(spark, data_dir):
    ranked_lists = collect_ranked_lists(suggestions.approx_top_items(spark, data_dir))
    hits = list(
        count_top_10_hits(ranked_lists, *load_saved_vectors(data_dir), allow_self=True)
    )
    assert np.mean(hits) >= 9.5 and min(hits) >= 1


def test_approx_similar_users_has_high_recall(spark, data_dir):
    users, _ = load_saved_vectors(data_dir)
    unit_vectors = {
        user: features / np.linalg.norm(features)
        for user, features in users.items()
        if any(features)
    }
    ranked_lists = collect_ranked_lists(
        neighbours.approx_similar_users(spark, data_dir)
    )
    assert (
        np.mean(
            list(
                count_top_10_hits(
                    ranked_lists, unit_vectors, unit_vectors, allow_self=False
                )
            )
        )
        >= 9
    )


def test_approx_top_items_has_high_recall_on_unclustered_items(spark, tmp_path):
    vectors = (np.random.default_rng(3).normal(size=(80_300, 10)) * 1024).round() / 1024
    users = {
        f"reader{n}": features for n, features in enumerate(vectors[:300].tolist())
    }
    items = dict(enumerate(vectors[300:].tolist()))
    input_dir = write_tables(
        tmp_path,
        user_factors=[(n, *user) for n, user in enumerate(users.items())],
        item_factors=list(items.items()),
    )
    hits = list(
        count_top_10_hits(
            collect_ranked_lists(suggestions.approx_top_items(spark, input_dir)),
            users,
            items,
            allow_self=True,
        )
    )
    assert np.mean(hits) >= 9.9 and min(hits) >= 5


def test_user_clusters_are_compact_and_converged(spark, medium_dir, output_dir):
    users, _ = load_saved_vectors(medium_dir)
    user_nos, labels, distances = map(
        np.array,
        zip(*collect_rows(neighbours.taste_clusters(spark, medium_dir, output_dir))),
    )
    assert list(user_nos) == sorted(users) and set(labels) == set(range(12))
    points = np.array([users[user] for user in user_nos])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(12)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(squared_distances[np.arange(len(points)), labels])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    assert_rows_equal(
        Outputs(spark, output_dir).read("segment_centres").drop("n_users"),
        list(enumerate(centroids.tolist())),
    )


def test_handles_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        user_factors=[(n, name, pad_vector(n // 2)) for n, name in enumerate("abc")],
    )
    (_, a, _), (_, b, _), (_, c, distance) = collect_rows(
        neighbours.taste_clusters(spark, input_dir)
    )
    assert a == b != c and distance == 0


def test_users_with_identical_vectors_share_a_cluster(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, user_factors=[(1, "a", pad_vector(1)), (2, "b", pad_vector(1))]
    )
    assert collect_rows(neighbours.taste_clusters(spark, input_dir)) == [
        ("a", 0, 0.0),
        ("b", 0, 0.0),
    ]


def test_explanations_match_sql_when_liked_items_span_multiple_chunks(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(explanations, "LOVED_BOOKS_PER_SHELF", 3)
    assert_matches_sql(
        suggestions.explain_top_items(spark, small_dir),
        suggestions_sql.EXPLAINED_ITEMS,
        small_dir,
    )


def test_top_items_json_filters_by_user(spark, dirty_dir):
    responses_by_user = dict(collect_rows(suggestions.top_items_json(spark, dirty_dir)))
    assert collect_rows(
        suggestions.top_items_json(spark, dirty_dir, user_no="007")
    ) == [("007", responses_by_user["007"])]
    assert (
        collect_rows(
            suggestions.top_items_json(spark, dirty_dir, user_no="nobody at all")
        )
        == []
    )
