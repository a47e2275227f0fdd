"""Test that exiting a scope removes only the intermediate tables created within it."""

import pytest

from forgelens.session import (
    materialize,
    materialize_result,
    run_concurrently,
    temporary_steps,
)


def test_scope_cleans_up_own_tables_from_all_threads_on_error(spark, stored_steps):
    existing_df = materialize(spark.range(3))
    steps_before = stored_steps()
    with pytest.raises(ZeroDivisionError), temporary_steps(spark):
        run_concurrently(spark, materialize, [spark.range(1), spark.range(2)])
        assert len(stored_steps()) == 3
        raise ZeroDivisionError
    assert stored_steps() == steps_before and existing_df.count() == 3


def test_materialize_result_drops_intermediates_and_keeps_result_until_scope_exits(
    spark, stored_steps
):
    with temporary_steps(spark):
        result_df = materialize_result(
            spark, lambda: materialize(spark.range(5)).filter("id > 1")
        )
        assert len(stored_steps()) == 1 and result_df.count() == 3
    assert not stored_steps()
