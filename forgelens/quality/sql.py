"""DuckDB SQL reference implementations of the data quality reports, used by the tests for comparison."""

from forgelens.quality.queries import MONITORED_FIELDS
from forgelens.sources.sql import COMMITS, LINES, REVISIONS, leading_date

KEY_CHECKS = f"""{LINES},
checks AS (
    SELECT path, column_name, count(doc) AS records, count(data) - count(doc) AS unreadable,
        count(*) FILTER (list_contains(json_keys(doc), column_name)) AS with_key, with_key > 0 AS success
    FROM (SELECT *, unnest(['sha', 'parents', 'commit', 'committer', 'author']) AS column_name FROM lines)
    WHERE feed = 'commits' AND daily GROUP BY path, column_name),
verdicts AS (
    SELECT path, records, unreadable,
        coalesce(list(column_name ORDER BY column_name) FILTER (NOT success), []) AS missing_keys,
        bool_and(success) AS passed
    FROM checks GROUP BY ALL)"""

COMMIT_KEY_REPORT = f"""WITH {KEY_CHECKS}
SELECT path, column_name, records, with_key, success, bool_and(success) OVER () AS gate_passed FROM checks"""

CHANGED_FILES_KEY_REPORT = f"""WITH {KEY_CHECKS}
SELECT path, column_name, success, bool_and(success) OVER () AS gate_passed FROM checks
WHERE path IN (SELECT replace(path, 'data/raw/commits/', '') FROM changed_files)"""

REPOSITORY_KEY_REPORT = f"""WITH {LINES},
batch AS (SELECT doc FROM documents WHERE feed = 'repositories' AND path = 'data.json'),
checks AS (
    SELECT column_name, (SELECT count(*) FROM batch) AS records,
        (SELECT count(*) FROM batch WHERE list_contains(json_keys(doc), column_name)) AS with_key
    FROM (SELECT unnest(['id', 'name', 'full_name', 'private', 'owner']) AS column_name))
SELECT *, with_key > 0 AS success, bool_and(with_key > 0) OVER () AS gate_passed FROM checks"""

KEY_VIOLATIONS = f"""WITH {LINES},
keys AS (
    SELECT feed AS table_name, path, if(feed = 'commits', doc ->> 'sha', doc ->> 'id') AS key_1,
        if(feed = 'commits', NULL, doc ->> 'updated_at') AS key_2
    FROM documents WHERE feed <> 'repositories')
SELECT table_name, key_1, key_2,
    if(key_1 IS NULL OR (table_name = 'issues' AND key_2 IS NULL), 'null_key', 'repeated_key') AS problem,
    count(*) AS documents, count(DISTINCT path) AS files
FROM keys GROUP BY table_name, key_1, key_2 HAVING problem = 'null_key' OR count(*) > 1"""

MISFILED_DOCUMENTS = f"""WITH {LINES}
SELECT feed, path,
    {leading_date("doc ->> if(feed = 'commits', '$.commit.committer.date', '$.updated_at')")} AS day,
    count(*) AS documents
FROM documents
WHERE feed <> 'repositories' AND day IS DISTINCT FROM if(daily, {leading_date("replace(path, '/', '-')")}, NULL)
GROUP BY ALL"""

PULL_REQUEST_SHARE = f"""WITH {LINES}
SELECT repo, count(DISTINCT id) AS issues, count(DISTINCT id) FILTER (marker IS NOT NULL) AS pull_requests,
    pull_requests / issues AS share
FROM (SELECT doc ->> 'repo' AS repo, doc ->> 'id' AS id, doc ->> 'pull_request' AS marker
      FROM documents WHERE feed = 'issues')
WHERE id IS NOT NULL GROUP BY repo"""

NULLS_PER_FIELD = "\nUNION ALL\n".join(
    f"""SELECT date_trunc('month', fetched_at)::DATE AS month, '{field}' AS field, count(*) AS documents,
        count(*) - count({field}) AS null_count, null_count / count(*) AS null_share, null_count = 0 AS passed
    FROM commit_docs GROUP BY month"""
    for field in MONITORED_FIELDS
)

DAILY_RECONCILIATION = f"""WITH {COMMITS},
counted AS (
    SELECT commit.committer.date::DATE AS day, 'raw' AS kind FROM commit_docs
    UNION ALL SELECT commit.committer.date::DATE, 'committed' FROM commits
    UNION ALL SELECT commit.author.date::DATE, 'authored' FROM commits
    UNION ALL SELECT commit.author.date::DATE, 'same' FROM commits
    WHERE commit.author.date::DATE IS NOT DISTINCT FROM commit.committer.date::DATE)
SELECT day, count(*) FILTER (kind = 'raw') AS raw_rows, count(*) FILTER (kind = 'committed') AS committed,
    count(*) FILTER (kind = 'authored') AS authored, count(*) FILTER (kind = 'same') AS same_day
FROM counted GROUP BY day"""

ARRIVAL_LAGS = f"""WITH {COMMITS}, {REVISIONS},
lags AS (
    SELECT 'commits' AS feed, fetched_at::DATE - commit.committer.date::DATE AS lag_days FROM commits
    UNION ALL SELECT 'issues', fetched_at::DATE - updated_at::DATE FROM revisions)
SELECT feed, lag_days::INT AS lag_days, count(*) AS documents, max(share) AS cumulative_share,
    lag_days > 3 AS beyond_lookback
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share
      FROM lags WHERE lag_days IS NOT NULL)
GROUP BY feed, lag_days"""
