"""DuckDB reference queries that compute the expected warehouse results for the tests."""

from forgelens.quality.sql import KEY_CHECKS
from forgelens.sources.sql import (
    ACCOUNTS,
    COMMITS,
    HUMAN_COMMITS,
    LATEST_ISSUES,
    LINES,
    REVISIONS,
    calendar,
    leading_timestamp,
    snapshots,
)

_RECENT_DATES = calendar("2024-06-27", "2024-06-30")
_SNAPSHOT_COLUMNS = (
    "id::VARCHAR AS id, number, state, created_at, updated_at, closed_at, date, repo"
)
_BATCH = "CASE WHEN fetched_at < DATE '2024-01-01' THEN 1 WHEN fetched_at < DATE '2024-06-01' THEN 2 ELSE 3 END"

_ACCEPTED_COMMITS = f"""accepted_commits AS (
    SELECT doc ->> 'sha' AS sha, doc ->> 'node_id' AS node_id, doc ->> '$.author.id' AS author_id,
        {leading_timestamp("doc ->> '$.commit.author.date'")} AS created_at, doc ->> 'repo' AS repo,
        doc ->> '$.committer.id' AS committer_id, path, line_id
    FROM documents
    WHERE feed = 'commits' AND sha IS NOT NULL
        AND (created_at IS NOT NULL OR (doc ->> '$.commit.author.date') IS NULL))"""

_ACCEPTED_USERS = """accepted_users AS (
    SELECT a ->> 'login' AS login, a ->> 'id' AS id, a ->> 'node_id' AS node_id,
        a ->> 'avatar_url' AS avatar_url, a ->> 'url' AS url, a ->> 'type' AS type,
        a ->> 'user_view_type' AS user_view_type, a ->> 'site_admin' AS site_admin, role, path, line_id
    FROM (SELECT *, 0 AS role, doc -> 'author' AS a FROM documents
          UNION ALL SELECT *, 1, doc -> 'committer' FROM documents)
    WHERE feed = 'commits' AND id IS NOT NULL AND coalesce(site_admin, 'true') IN ('true', 'false'))"""

_ISSUE_FAILURES = rf"""issue_values AS (
    SELECT line_id, path, field, doc ->> field AS raw_value
    FROM (SELECT *, unnest(['id', 'number', 'comments', 'locked', 'created_at', 'updated_at', 'closed_at']) AS field
          FROM documents WHERE feed = 'issues')),
failures AS (
    SELECT line_id, path, field, if(raw_value IS NULL, 'missing', 'bad_value') AS problem, raw_value
    FROM issue_values
    WHERE CASE WHEN raw_value IS NULL THEN field IN ('id', 'updated_at')
               WHEN field IN ('number', 'comments')
                   THEN NOT regexp_full_match(raw_value, '[+-]?\d+') OR try_cast(raw_value AS BIGINT) IS NULL
               WHEN field = 'locked' THEN raw_value NOT IN ('true', 'false')
               ELSE field <> 'id' AND {leading_timestamp("raw_value")} IS NULL END)"""

TABLE_SIZES = f"""WITH {COMMITS}, {ACCOUNTS}, {REVISIONS}
SELECT table_name, string_split(names, ' ') AS column_names, 0::BIGINT AS rows_after_init, rows_loaded
FROM (SELECT 'commits' AS table_name, 'sha node_id author_id created_at repo committer_id' AS names,
          count(*) AS rows_loaded FROM commits
      UNION ALL SELECT 'users', 'login id node_id avatar_url url type user_view_type site_admin', count(*)
      FROM accounts
      UNION ALL SELECT 'issues', 'url repository_url id node_id number title labels state locked comments '
          || 'created_at updated_at closed_at author_association repo', count(*) FROM revisions
      UNION ALL SELECT 'daily_issues', 'id number state created_at updated_at closed_at date repo', count(*)
      FROM {snapshots("revisions", _RECENT_DATES)})"""

LOADED_COMMITS = f"""WITH {LINES}, {_ACCEPTED_COMMITS}
SELECT * EXCLUDE (path, line_id) FROM accepted_commits
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY path, line_id) = 1"""

LOADED_USERS = f"""WITH {LINES}, {_ACCEPTED_USERS}
SELECT * EXCLUDE (role, path, line_id) FROM accepted_users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY role, path, line_id) = 1"""

LOADED_ISSUES = f"""WITH {LINES}, {_ISSUE_FAILURES}
SELECT doc ->> 'url' AS url, doc ->> 'repository_url' AS repository_url, doc ->> 'id' AS id,
    doc ->> 'node_id' AS node_id, try_cast(doc ->> 'number' AS BIGINT) AS number, doc ->> 'title' AS title,
    if(json_array_length(doc, '$.labels') > 0,
       list_transform(json_extract(doc, '$.labels[*]'), lambda l: l ->> 'name'), [NULL]) AS labels,
    doc ->> 'state' AS state, (doc ->> 'locked') = 'true' AS locked,
    try_cast(doc ->> 'comments' AS BIGINT) AS comments,
    {leading_timestamp("doc ->> 'created_at'")} AS created_at,
    {leading_timestamp("doc ->> 'updated_at'")} AS updated_at,
    {leading_timestamp("doc ->> 'closed_at'")} AS closed_at,
    doc ->> 'author_association' AS author_association, doc ->> 'repo' AS repo
FROM documents ANTI JOIN failures USING (line_id)
WHERE feed = 'issues' AND coalesce(json_type(doc, '$.labels'), 'NULL') IN ('ARRAY', 'NULL')
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY path, line_id) = 1"""

LOAD_COUNTS = f"""WITH {LINES}, {_ACCEPTED_COMMITS}, {_ACCEPTED_USERS},
staged AS (SELECT * FROM lines WHERE feed = 'commits' AND loaded),
targets AS (
    SELECT 'commits' AS target, count(DISTINCT sha) AS keys FROM accepted_commits
    UNION ALL SELECT 'users', count(DISTINCT id) FROM accepted_users)
SELECT run, target, (SELECT count(DISTINCT path) FROM staged) AS files,
    (SELECT count(data) FROM staged) AS staged, if(run = 3, 0, keys) AS inserted, if(run = 1, 0, keys) AS stored
FROM (SELECT *, unnest([1, 2, 3]) AS run FROM targets)"""

MERGES_PER_REPOSITORY = f"""WITH {LINES},
staged AS (
    SELECT doc ->> 'repo' AS repo, doc ->> 'sha' AS sha, doc FROM documents
    WHERE feed = 'commits' AND sha IS NOT NULL),
merges AS (
    SELECT sha FROM (SELECT sha, unnest(json_extract_string(doc, '$.parents[*].sha')) AS parent FROM staged)
    GROUP BY sha HAVING count(DISTINCT parent) > 1)
SELECT repo, count(DISTINCT sha) AS commits, count(DISTINCT sha) FILTER (sha IN (FROM merges)) AS merges
FROM staged GROUP BY repo"""

ACCUMULATED_PARENTS = f"""WITH {LINES},
offers AS (
    SELECT doc ->> 'sha' AS sha, unnest(json_extract_string(doc, '$.parents[*].sha')) AS parent_sha,
        doc ->> 'repo' AS repo, added_in
    FROM (SELECT *, 1 AS added_in FROM documents WHERE path < '2024/04/01'
          UNION ALL SELECT *, 2 FROM documents WHERE path >= '2024/03/29')
    WHERE feed = 'commits'),
pairs AS (
    SELECT sha, parent_sha, min(repo) AS repo, added_in FROM offers WHERE sha IS NOT NULL AND parent_sha IS NOT NULL
    GROUP BY sha, parent_sha, added_in
    QUALIFY row_number() OVER (PARTITION BY sha, parent_sha ORDER BY added_in) = 1)
SELECT *, count(*) OVER (PARTITION BY repo) AS repo_pairs FROM pairs"""

REJECTIONS_BY_REASON = f"""WITH {LINES}, {_ACCEPTED_COMMITS}, {_ISSUE_FAILURES},
judged AS (
    SELECT feed, target, path, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN target = 'commits' AND (doc ->> 'sha') IS NULL THEN 'missing_key'
        WHEN target = 'commits' AND line_id NOT IN (SELECT line_id FROM accepted_commits) THEN 'bad_value'
        WHEN target = 'users' AND len(list_filter([doc -> 'author', doc -> 'committer'], lambda a:
            (a ->> 'id') IS NOT NULL AND (a ->> 'site_admin') NOT IN ('true', 'false'))) > 0 THEN 'bad_value'
        WHEN target = 'issues' AND ((doc ->> 'id') IS NULL OR (doc ->> 'updated_at') IS NULL) THEN 'missing_key'
        WHEN target = 'issues' AND (line_id IN (SELECT line_id FROM failures)
            OR json_type(doc, '$.labels') NOT IN ('ARRAY', 'NULL')) THEN 'bad_value' END AS reason
    FROM (SELECT *, unnest(if(feed = 'commits', ['commits', 'users'], ['issues'])) AS target FROM lines
          WHERE loaded AND data IS NOT NULL AND feed <> 'repositories'))
SELECT feed, target, reason, count(*) AS rejected_lines, count(DISTINCT path) AS files
FROM judged WHERE reason IS NOT NULL GROUP BY feed, target, reason"""

BATCH_VALIDATION_REPORT = f"""WITH {KEY_CHECKS}, {_ACCEPTED_COMMITS},
winners AS (SELECT min(path) AS path FROM accepted_commits JOIN verdicts USING (path) WHERE passed GROUP BY sha)
SELECT path, passed, missing_keys, records, (SELECT count(*) FROM winners w WHERE w.path = v.path) AS inserted
FROM verdicts v"""

ISSUE_CAST_FAILURES = f"""WITH {LINES}, {_ISSUE_FAILURES}
SELECT * FROM failures
UNION ALL
SELECT line_id, path, 'document', 'unreadable', NULL FROM lines
WHERE feed = 'issues' AND loaded AND data IS NOT NULL AND doc IS NULL"""

NEWLY_INSERTED_COMMITS = f"""WITH {COMMITS}
SELECT sha, node_id, author.id::VARCHAR AS author_id, commit.author.date AS created_at, repo,
    committer.id::VARCHAR AS committer_id
FROM commits WHERE fetched_at >= DATE '2024-06-01'"""

BATCH_COUNTS = f"""WITH {ACCOUNTS},
keys AS (
    SELECT 'commits' AS target, min({_BATCH}) AS batch FROM commit_docs GROUP BY sha
    UNION ALL SELECT 'users', min({_BATCH}) FROM sightings WHERE id IS NOT NULL GROUP BY id)
SELECT batch, target, (SELECT count(*) FROM commit_docs WHERE {_BATCH} = b.batch) AS staged,
    (SELECT count(*) FROM keys k WHERE k.target = b.target AND k.batch = b.batch) AS inserted,
    (SELECT count(*) FROM keys k WHERE k.target = b.target AND k.batch <= b.batch) AS stored
FROM (SELECT batch, unnest(['commits', 'users']) AS target FROM (SELECT unnest([1, 2, 3]) AS batch)) b"""

RECENT_SNAPSHOTS = f"""WITH {REVISIONS}
SELECT {_SNAPSHOT_COLUMNS} FROM {snapshots("revisions", _RECENT_DATES)}"""

BACKFILLED_SNAPSHOTS = f"""WITH {REVISIONS}
SELECT {_SNAPSHOT_COLUMNS} FROM {snapshots("revisions", calendar("2024-04-01", "2024-06-30"))}"""

LATE_REVISION_SNAPSHOTS = f"""WITH {REVISIONS},
first_night AS (FROM revisions WHERE fetched_at::DATE <= DATE '2024-06-30'),
second_night AS (FROM revisions WHERE fetched_at::DATE <= DATE '2024-07-01')
SELECT *, updated_at < max(updated_at) OVER (PARTITION BY id, date) AS superseded
FROM (SELECT {_SNAPSHOT_COLUMNS} FROM {snapshots("first_night", _RECENT_DATES)}
      UNION SELECT {_SNAPSHOT_COLUMNS} FROM {snapshots("second_night", calendar("2024-06-28", "2024-07-01"))})"""

SNAPSHOT_CORRECTIONS = f"""WITH {REVISIONS},
on_time AS (FROM revisions WHERE fetched_at < DATE '2024-06-01'),
may AS {calendar("2024-05-01", "2024-05-31")}
SELECT id, date, if(stored.updated_at IS NULL, 'insert', 'replace') AS action,
    stored.updated_at AS old_updated_at, stored.state AS old_state, rebuilt.updated_at, rebuilt.state
FROM {snapshots("revisions", "may")} rebuilt LEFT JOIN {snapshots("on_time", "may")} stored USING (id, date)
WHERE stored.updated_at IS DISTINCT FROM rebuilt.updated_at"""

ISSUES_AT_CUTOFF = f"""WITH {REVISIONS},
known AS (
    SELECT *, false AS derived, updated_at AS observed_at FROM revisions
    UNION ALL
    SELECT * REPLACE ('open' AS state, created_at AS updated_at), true, revisions.updated_at FROM revisions
    WHERE revisions.state = 'closed')
SELECT id, repo, number, title, if(len(names) > 0, names, [NULL]) AS label_names, state, comments, created_at,
    updated_at, closed_at, derived
FROM known WHERE updated_at <= TIMESTAMP '2024-03-15 12:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, derived, observed_at) = 1"""

CURRENT_ISSUE_STATES = f"""WITH {LATEST_ISSUES}
SELECT id, repo, number, title, state, comments, updated_at, closed_at, first_batch, {_BATCH} AS last_batch
FROM latest_issues JOIN (SELECT id, min({_BATCH}) AS first_batch FROM issue_docs GROUP BY id) USING (id)"""

CURRENT_REPOSITORIES = """
SELECT id, full_name, private, stargazers_count, owner.login AS owner_login,
    min(fetched_at) OVER (PARTITION BY id) AS first_seen, fetched_at AS last_seen,
    (SELECT coalesce(list_sort(list(DISTINCT o.full_name)), []) FROM repo_docs o
     WHERE o.id = r.id AND o.full_name <> r.full_name) AS former_names
FROM repo_docs r QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""

LEADERBOARD_COUNTS = f"""WITH {HUMAN_COMMITS}
SELECT login, repo, count(*) AS count FROM human_commits GROUP BY login, repo"""

REPEATED_LEADERBOARD_LOGINS = f"""
SELECT 'unique' AS test_name, login, count(*) AS records FROM ({LEADERBOARD_COUNTS})
GROUP BY login HAVING count(*) > 1"""
