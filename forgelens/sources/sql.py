"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define the expected results as simply as possible and are not designed to scale. They
read the archive's datasets as views, and the tests compare the Spark results against them.
"""

COMMITS = """commits AS (
    SELECT * FROM commit_docs QUALIFY row_number() OVER (PARTITION BY sha ORDER BY fetched_at, repo) = 1)"""

REPOSITORY_COMMITS = """repository_commits AS (
    SELECT * FROM commit_docs QUALIFY row_number() OVER (PARTITION BY repo, sha ORDER BY fetched_at) = 1)"""

ACCOUNTS = """sightings AS (
    SELECT author.id, author.login, author.type, fetched_at, 0 AS role, repo, sha FROM commit_docs
    UNION ALL
    SELECT committer.id, committer.login, committer.type, fetched_at, 1, repo, sha FROM commit_docs),
accounts AS (
    SELECT id, login, type FROM sightings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, role, repo, sha) = 1)"""

HUMAN_COMMITS = f"""{COMMITS}, {ACCOUNTS},
human_commits AS (
    SELECT c.*, a.login FROM commits c JOIN accounts a ON a.id = c.committer.id
    WHERE a.type = 'User' AND a.login <> 'web-flow')"""

REVISIONS = """revisions AS (
    SELECT *, list_transform(labels, lambda l: l.name) AS names FROM issue_docs
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at) = 1)"""

LATEST_ISSUES = f"""{REVISIONS},
latest_issues AS (
    SELECT * FROM revisions QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"""

# doc is null unless the line is a JSON object.
LINES = r"""lines AS (
    SELECT *, ends_with(path, 'json') AS loaded,
        regexp_full_match(path, '\d{4}/\d\d/\d\d/data\.json') AS daily,
        CASE WHEN json_valid(data) AND regexp_matches(data, '^\s*\{') THEN data::JSON END AS doc
    FROM (SELECT 'commits' AS feed, * FROM commit_lines
          UNION ALL SELECT 'issues', * FROM issue_lines
          UNION ALL SELECT 'repositories', * FROM repo_lines)),
documents AS (SELECT * FROM lines WHERE loaded AND doc IS NOT NULL)"""

STATE_COUNTS = """count(*) FILTER (state = 'open') AS open_issues,
    count(*) FILTER (state = 'closed') AS closed_issues"""


def leading_date(expr: str) -> str:
    """Return SQL that parses the date prefix of a string expression, giving null if it is invalid."""
    return rf"try_cast(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def leading_timestamp(expr: str) -> str:
    """Return SQL that parses the timestamp prefix of a string expression, giving null if it is invalid."""
    return rf"try_cast(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d') AS TIMESTAMP)"


def calendar(start: str, end: str, step: str = "DAY") -> str:
    """Return a date spine subquery with one ``date`` per step from ``start`` to ``end``, inclusive."""
    return f"(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 {step}))::DATE AS date)"


def snapshots(revisions: str, dates: str) -> str:
    """Return a subquery that selects each issue's latest revision as of 00:00 on each date."""
    return f"""(SELECT r.*, d.date FROM {revisions} r JOIN {dates} d ON r.updated_at <= d.date
        QUALIFY row_number() OVER (PARTITION BY r.id, d.date ORDER BY r.updated_at DESC) = 1)"""
