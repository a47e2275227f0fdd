"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from forgelens.catalog import discover_queries
from forgelens.session import sql_settings


@pytest.fixture
def plan_of(spark, sample_archive, capsys):
    def explain(name: str) -> str:
        explain_conf = {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with sql_settings(spark, explain_conf):
            discover_queries()[name](spark, sample_archive).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "author_committer_credit",
        "author_retention",
        "commit_activity_rollup",
        "commit_history_gaps",
        "commit_landing_delay",
        "commit_time_window",
        "commit_volume_spikes",
        "committer_concentration",
        "feed_arrival_lag",
        "field_completeness",
        "issue_close_times",
        "issue_label_changes",
        "issue_state_periods",
        "label_backlog",
        "open_issue_backlog",
        "repository_daily_features",
        "repository_scorecard",
        "rolling_active_authors",
        "weekly_issue_flow",
    ],
)
def test_reports_prune_long_text_columns_and_avoid_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert read_schemas and not re.search(
        "message|title|avatar_url|description", read_schemas
    )
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plan)


def test_cutoff_predicate_is_pushed_down(plan_of):
    assert "LessThanOrEqual(updated_at,2024-06-30T00:00)" in plan_of(
        "open_issue_backlog"
    )


def test_filters_do_not_duplicate_json_parsing(plan_of):
    commit_parse_expr = (
        "from_json(StructField(values,ArrayType(StructType(StructField(sha,"
    )
    assert plan_of("primary_key_violations").count(commit_parse_expr) == 1
