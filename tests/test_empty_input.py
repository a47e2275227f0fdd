"""Check that every query either handles an empty archive or raises EmptyInputError."""

import pytest

from forgelens.catalog import discover_queries
from forgelens.errors import EmptyInputError
from tests.support import collect_records, write_archive

QUERIES_REQUIRING_INPUT = {
    "daily_commit_features",
    "forecast_daily_commits",
    "forecast_next_days",
    "forecast_tuning",
    "score_saved_model",
    "split_train_test",
}

EMPTY_INPUT_ROW_COUNTS = {
    "approx_active_authors": 1,
    "baseline_error_percentiles": 4,
    "commit_activity_rollup": 1,
    "load_audit": 6,
    "rebuild_warehouse": 4,
    "resume_interrupted_load": 6,
    "validate_repositories": 5,
}


@pytest.fixture(scope="module")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_queries())
def test_empty_archive(spark, empty_archive, name):
    query = discover_queries()[name]
    if name in QUERIES_REQUIRING_INPUT:
        with pytest.raises(EmptyInputError):
            query(spark, empty_archive)
    else:
        assert len(
            collect_records(query(spark, empty_archive))
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
