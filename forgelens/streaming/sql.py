"""DuckDB reference queries that tests use to verify the streaming jobs' final tables."""

from forgelens.quality.sql import KEY_CHECKS
from forgelens.sources.sql import (
    ACCOUNTS,
    COMMITS,
    LATEST_ISSUES,
    REPOSITORY_COMMITS,
    STATE_COUNTS,
)

LANDED_DELIVERIES = """
SELECT commit.committer.date::DATE AS day, repo, sha, fetched_at, commit.message AS message FROM commit_docs"""

COMMITS_WITH_LOGINS = f"""WITH {COMMITS}, {ACCOUNTS}
SELECT sha, node_id, author.id::VARCHAR AS author_id, commit.author.date AS created_at, repo,
    committer.id::VARCHAR AS committer_id, a.login AS author_login, b.login AS committer_login
FROM commits LEFT JOIN accounts a ON a.id = author.id LEFT JOIN accounts b ON b.id = committer.id"""

FILE_VALIDATION_RESULTS = f"WITH {KEY_CHECKS} SELECT * FROM verdicts"

ON_TIME_AND_LATE_COMMITS = f"""WITH {REPOSITORY_COMMITS}
SELECT repo, day, count(*) FILTER (fetched_at::DATE - day <= 3) AS commits,
    count(*) FILTER (fetched_at::DATE - day > 3) AS late_commits
FROM (SELECT *, commit.committer.date::DATE AS day FROM repository_commits)
WHERE day IS NOT NULL GROUP BY repo, day"""

WORKING_SESSIONS = """WITH commit_events AS (
    SELECT DISTINCT repo, committer.id AS committer_id, sha, commit.committer.date AS moment FROM commit_docs
    WHERE committer.id IS NOT NULL AND commit.committer.date IS NOT NULL),
gaps AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY repo, committer_id ORDER BY moment) + INTERVAL 30 MINUTE AS gap
    FROM commit_events)
SELECT repo, committer_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS commits
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY repo, committer_id ORDER BY moment) AS number FROM gaps)
GROUP BY repo, committer_id, number"""

CURRENT_ISSUE_COUNTS = f"""WITH {LATEST_ISSUES}
SELECT repo, count(*) AS issues, {STATE_COUNTS}, max(updated_at) AS last_update FROM latest_issues GROUP BY repo"""

STATE_TRANSITIONS = """WITH accepted AS (
    SELECT * FROM issue_docs
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY id ORDER BY fetched_at, updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT id, updated_at, fetched_at, repo, lag(state) OVER (PARTITION BY id ORDER BY updated_at) AS from_state,
    state AS to_state
FROM accepted QUALIFY from_state IS DISTINCT FROM to_state"""
