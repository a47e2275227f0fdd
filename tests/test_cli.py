"""End-to-end CLI tests that run the jobs in sequence, from recorded API responses to a forecast."""

import pytest

from forgelens.cli import main
from forgelens.plans import sql as plans_sql
from forgelens.sources.archive import RECORDED_API_URL
from forgelens.sources.store import Store
from forgelens.streaming import sql as streaming_sql
from forgelens.warehouse import sql as warehouse_sql
from tests.support import assert_matches_sql, read_archive, tuples, write_files


@pytest.fixture
def run(spark, sample_archive, tmp_path):
    """Return a CLI runner that expands {tmp} to the test's temp directory and {data} to the sample archive."""
    return lambda command: main(
        [arg.format(tmp=tmp_path, data=sample_archive) for arg in command.split()]
    )


@pytest.fixture
def collection(sample_archive, tmp_path):
    write_files(
        tmp_path,
        {
            "repos.txt": [
                row["line"] for row in read_archive(sample_archive, "repo_list")
            ]
        },
    )
    window_args = f"--api-url {RECORDED_API_URL} --now 2024-06-30T12:00 --num-days 90"
    return (
        "--repo-file {tmp}/repos.txt --recorded {data}/api_pages.parquet " + window_args
    )


def test_pipeline_runs_end_to_end(run, collection, store, tmp_path, capsys):
    feed_arg = "--folder {tmp}/raw"
    warehouse_arg = "--warehouse {tmp}/store"
    for command in [
        f"collect --feed commits {collection} --out {{tmp}}/raw",
        f"compact-feed {feed_arg} --out {{tmp}}/raw",
        f"init {warehouse_arg} --commit",
        f"gated-load {warehouse_arg} {feed_arg}",
        f"load {warehouse_arg} {feed_arg} --transforms commits users --commit",
        f"compact {warehouse_arg} commits",
        f"leaderboard {warehouse_arg}",
        f"split {feed_arg} --target repo --out {{tmp}}/split",
        f"train {feed_arg} {warehouse_arg} --model-dir {{tmp}}/model --trees 2",
        f"score {feed_arg} --model-dir {{tmp}}/model --out {{tmp}}/store",
        f"forecast {feed_arg} {warehouse_arg} --cutoff 2024-07-01 --days 7 --trees 2",
        f"backtest {feed_arg} --origins 2024-06-01 --trees 1 --out {{tmp}}/store",
        f"tune {feed_arg} --model-dir {{tmp}}/model --depths 1",
        f"sql {warehouse_arg} TABLE`top_committers`",
        f"export {warehouse_arg} top_committers --to {{tmp}}/exported",
        f"flatten-feed {feed_arg} --out {{tmp}}/store",
        "unused-folders {tmp}/raw",
    ]:
        assert run(command) == 0, command
    assert all(
        store.read(name).count()
        for name in ("commits", "users", "top_committers", "prediction", "scores")
    )
    assert (
        store.read("forecast").count() == 7
        and store.read("backtest_errors").count() == 1
    )
    assert {"commit.author.date", "parents"} < set(store.read("flat_documents").columns)
    assert tuples(store.spark.read.parquet(str(tmp_path / "exported"))) == tuples(
        store.read("top_committers")
    )
    assert all(
        list((tmp_path / "split" / name).glob("*.csv")) for name in ("train", "test")
    )
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in ("|login", "validation_mae", "/raw/lines/write=")
    )


def test_validation_writes_report_before_failing(run, store, tmp_path):
    valid_doc = dict.fromkeys(["sha", "parents", "commit", "committer", "author"])
    write_files(
        tmp_path / "raw",
        {"2024/03/01/data.json": [valid_doc], "2024/03/02/data.json": []},
    )
    path_args = "--folder {tmp}/raw --out {tmp}/store"
    assert run(f"validate {path_args}") == 1
    assert set(
        tuples(store.read("commits_validation").filter("NOT success"), "path")
    ) == {("2024/03/02/data.json",)}
    assert run(f"validate {path_args} --suite repositories") == 1
    assert (
        run(
            f"validate-files {path_args} --files {{tmp}}/raw/2024/03/01/data.json notes.md"
        )
        == 0
    )
    assert (
        run(
            f"validate-files {path_args} --prefix data/raw --files data/raw/2024/03/02/data.json"
        )
        == 1
    )
    with pytest.raises(SystemExit):
        run(f"validate-files {path_args}")


def test_score_without_model_fails_with_clear_error(run, caplog):
    assert run("score --folder {data}/commit_lines.parquet --model-dir {tmp}/none") == 1
    assert "no daily commit model" in caplog.text


def test_refresh_resumes_without_original_source(
    spark, run, collection, sample_archive, awkward_archive, tmp_path
):
    refresh_command = "refresh leaderboard --project {tmp}/project --run-id night-1"
    assert run(f"{refresh_command} {collection} --stop-after land") == 0
    assert (
        run(f"{refresh_command} {collection.replace('{data}', awkward_archive)}") == 0
    )
    leaderboard_df = Store(spark, str(tmp_path / "project/warehouse")).read(
        "top_committers"
    )
    assert_matches_sql(leaderboard_df, sample_archive, plans_sql.COLLECTED_LEADERBOARD)


def test_typed_document_jobs_match_reference_sql(run, store, sample_archive):
    warehouse_arg = "--warehouse {tmp}/store"
    for command in [
        f"load-batch commits {warehouse_arg} --documents {{data}}/commit_docs.parquet --batch 1",
        f"load-batch issues {warehouse_arg} --documents {{data}}/issue_docs.parquet --batch 1",
        f"daily {warehouse_arg} --today 2024-06-29 --num-days 2",
        f"daily {warehouse_arg} --today 2024-06-30 --repair",
        f"merge repositories {warehouse_arg} --documents {{data}}/repo_docs.parquet",
        f"leaderboard {warehouse_arg}",
        f"forecast-repositories {warehouse_arg} --documents {{data}}/commit_docs.parquet",
        "stream open-issue-counts --inbox {data}/issue_docs* --out {tmp}/store",
        "query issues_as_of --data-dir {data} --out {tmp}/store",
    ]:
        assert run(command) == 0, command
    assert run(f"test-models {warehouse_arg}") == 1
    for table, statement in {
        "daily_issues": warehouse_sql.RECENT_SNAPSHOTS,
        "repositories": warehouse_sql.CURRENT_REPOSITORIES,
        "top_committers": warehouse_sql.LEADERBOARD_COUNTS,
        "issue_counts": streaming_sql.CURRENT_ISSUE_COUNTS,
        "issues_as_of": warehouse_sql.ISSUES_AT_CUTOFF,
    }.items():
        assert_matches_sql(store.read(table), sample_archive, statement)
