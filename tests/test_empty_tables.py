"""Check that every job runs to completion on empty input tables."""

import pytest

from starshelf.cli import JOBS
from tests.support import running_ahead

# Reports with a fixed row count; every other job returns no rows on empty input.
FIXED_ROW_COUNTS = {
    "als_grid_search": 9,
    "audit_ratings": 10,
    "augmentation_lift": 3,
    "calibrate_star_bounds": 4,
    "class_prior": 1,
    "class_token_totals": 1,
    "converted_count": 1,
    "evaluate_model": 1,
    "mean_squared_error": 1,
    "ranking_metrics": 3,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with running_ahead(request, lambda job: job(spark, empty_dir).collect()) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS.values())
def test_job_runs_on_empty_tables(results, job):
    assert len(results[job].result()) == FIXED_ROW_COUNTS.get(job.__name__, 0)
