"""DuckDB reference queries that tests use to verify the results of the refresh pipelines."""

from forgelens.collection.sql import PAGE_CHAINS
from forgelens.sources.sql import (
    HUMAN_COMMITS,
    STATE_COUNTS,
    calendar,
    leading_timestamp,
    snapshots,
)


def _is_timestamp_or_null(json_path: str) -> str:
    value_expr = f"(doc ->> '{json_path}')"
    return f"({value_expr} IS NULL OR {leading_timestamp(value_expr)} IS NOT NULL)"


def _is_integer_or_null(json_path: str) -> str:
    value_expr = f"coalesce(doc ->> '{json_path}', '0')"
    return rf"regexp_full_match({value_expr}, '[+-]?\d+') AND try_cast({value_expr} AS BIGINT) IS NOT NULL"


COLLECTED_LEADERBOARD = f"""WITH RECURSIVE {PAGE_CHAINS},
landed AS (
    SELECT *, [left(doc ->> '$.commit.committer.date', 10)] AS day FROM elements
    WHERE feed = 'commits' AND well_formed),
passing AS (
    SELECT day FROM landed GROUP BY day
    HAVING list_has_all(flatten(list(json_keys(doc))), ['sha', 'parents', 'commit', 'committer', 'author'])),
kept AS (SELECT landed.* FROM landed JOIN passing ON landed.day IS NOT DISTINCT FROM passing.day),
commits AS (
    SELECT repo, doc ->> '$.committer.id' AS id FROM kept
    WHERE (doc ->> 'sha') IS NOT NULL AND {_is_timestamp_or_null("$.commit.author.date")}
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'sha' ORDER BY repo, page, position) = 1),
accounts AS (
    SELECT a ->> 'id' AS id, a ->> 'login' AS login, a ->> 'type' AS type
    FROM (SELECT *, 0 AS role, doc -> 'author' AS a FROM kept UNION ALL SELECT *, 1, doc -> 'committer' FROM kept)
    WHERE coalesce(a ->> 'site_admin', 'true') IN ('true', 'false')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY role, repo, page, position) = 1)
SELECT login, repo, count(*) AS count FROM commits JOIN accounts USING (id)
WHERE type = 'User' AND login <> 'web-flow' GROUP BY login, repo"""

COLLECTED_ISSUE_BACKLOG = f"""WITH RECURSIVE {PAGE_CHAINS},
timed AS (
    SELECT * REPLACE ({leading_timestamp("updated_at")} AS updated_at), doc ->> 'id' AS id FROM issue_elements
    WHERE well_formed AND {_is_timestamp_or_null("created_at")} AND {_is_timestamp_or_null("closed_at")}
        AND {_is_integer_or_null("number")} AND {_is_integer_or_null("comments")}
        AND coalesce(doc ->> 'locked', 'true') IN ('true', 'false')
        AND coalesce(json_type(doc, '$.labels'), 'NULL') IN ('ARRAY', 'NULL')),
revisions AS (
    SELECT * FROM timed WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY copy, repo, page, position) = 1)
SELECT date, repo, {STATE_COUNTS}
FROM {snapshots("revisions", calendar("2024-06-27", "2024-06-30"))} GROUP BY date, repo"""

_PUBLISHED_ROWS = f"""{HUMAN_COMMITS}
SELECT 'top_committers_all_time' AS table_name, login, repo, NULL::TIMESTAMP AS date, count(*) AS value
FROM human_commits GROUP BY login, repo
UNION ALL
SELECT 'prediction', NULL, NULL, commit.committer.date::DATE::TIMESTAMP AS day, count(*) FROM commit_docs
WHERE day IS NOT NULL GROUP BY day QUALIFY row_number() OVER (ORDER BY day DESC) <= ceil(count(*) OVER () / 10)"""

PUBLISHED_VALUES = f"""WITH early_docs AS (SELECT * FROM commit_docs WHERE fetched_at < DATE '2024-06-01')
SELECT now.*, earlier.value AS previous_value
FROM (WITH {_PUBLISHED_ROWS}) now LEFT JOIN (WITH {_PUBLISHED_ROWS.replace("commit_docs", "early_docs")}) earlier
    ON (now.login, now.repo, now.date) IS NOT DISTINCT FROM (earlier.login, earlier.repo, earlier.date)"""
