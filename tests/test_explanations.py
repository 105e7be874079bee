"""Check that explanations match with and without broadcasting item vectors, and that broadcasting avoids shuffling them."""

import pytest

from starshelf.operators import explanations
from starshelf.session import local_frame
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

BOOK_VECTORS = {1: [1.0, 0.0], 2: [0.0, 0.0], 3: [0.0, 2.0], 5000: [0.0, 1.0]} | {
    n: [3.0, 4.0] for n in range(10, 2500)
}
LIKED_PAIRS = [
    ("ann", 1),
    ("ann", 9),
    ("bob", 2),
    *(("guest", n) for n in (5000, *range(10, 2500))),
]
EXPECTED_EXPLANATIONS = [
    ("guest", 1, 1, 10, 0.6),
    ("ann", 1, 3, 1, 0.0),
    ("ann", 2, 2, None, None),
    ("ann", 3, 8, None, None),
    ("guest", 2, 3, 5000, 1.0),
    ("bob", 1, 1, None, None),
    (None, 1, 1, None, None),
]


def explain(spark):
    return explanations.find_most_similar_loved(
        local_frame(
            spark, EXPECTED_EXPLANATIONS, "user_no STRING, rank INT, item_id BIGINT"
        ).coalesce(1),
        local_frame(spark, LIKED_PAIRS, "user_no STRING, item_id BIGINT"),
        local_frame(
            spark, BOOK_VECTORS.items(), "item_id BIGINT, features ARRAY<FLOAT>"
        ),
        width=2,
    )


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shelves"]
)
def test_preserves_all_recommendations_and_breaks_ties_by_lowest_id(
    spark, session_settings
):
    with settings(spark, session_settings):
        assert_rows_equal(explain(spark), EXPECTED_EXPLANATIONS)


def test_small_catalog_plan_avoids_vector_collect_list_and_window(spark):
    plan = get_physical_plan(explain(spark))
    assert "collect_list(struct(" not in plan and "Window" not in plan
