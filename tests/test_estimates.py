"""Check that sketch-based reports stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from starshelf.plans import book_reports, book_reports_sql, evaluation, evaluation_sql
from tests.support import collect_rows, collect_sql_rows


@pytest.fixture(params=["medium_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_tag_readers_within_error_bound(spark, data_dir):
    exact_rows = collect_sql_rows(book_reports_sql.EXACT_TAG_READERS, data_dir)
    approx_rows = collect_rows(book_reports.approx_tag_readers(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_error_quantiles_within_rank_tolerance(spark, data_dir):
    errors_by_rating = defaultdict(list)
    errors_sql = f"SELECT rating, abs(rating - prediction) FROM ({evaluation_sql.RATING_PREDICTIONS})"
    for rating, error in collect_sql_rows(errors_sql, data_dir):
        errors_by_rating[rating].append(error)
    approx_rows = collect_rows(evaluation.approx_error_quantiles(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [
        (rating, pct, len(errors_by_rating[rating]))
        for rating in errors_by_rating
        for pct in (50, 90, 99)
    ]
    for rating, pct, n, estimate in approx_rows:
        sorted_errors = sorted(errors_by_rating[rating])
        min_rank = math.floor((pct / 100 - 0.001) * n)
        max_rank = math.ceil((pct / 100 + 0.001) * n)
        assert (
            sorted_errors[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_errors[min(max_rank, n - 1)]
        )
