"""DuckDB reference queries that produce the expected results for the collection tests."""

from forgelens.sources.sql import LINES, REPOSITORY_COMMITS, leading_date

_PAGES = r"""listed AS (
    SELECT repo, regexp_full_match(repo, '[^/\s\pZ]+/[^/\s\pZ]+') AS well_formed
    FROM (SELECT DISTINCT regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS repo FROM repo_list)),
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1)"""

PAGE_CHAINS = f"""{_PAGES},
sound_pages AS (
    SELECT url, next_url, json_extract(doc, '$[*]') AS elements FROM answers
    WHERE json_type(doc) = 'ARRAY' AND len(list_filter(json_type(doc, '$[*]'), lambda t: t <> 'OBJECT')) = 0),
walk AS (
    SELECT repo, well_formed, feed, []::VARCHAR[] AS passed,
        'https://api.forge.example/repos/' || repo || '/' || feed || '?since=2024-04-01&until=2024-06-30'
            || if(feed = 'issues', '&state=all', '') || '&per_page=100' AS url
    FROM (SELECT *, unnest(['commits', 'issues']) AS feed FROM listed)
    UNION ALL
    SELECT repo, well_formed, feed, list_append(passed, url), next_url
    FROM walk JOIN sound_pages USING (url) WHERE NOT list_contains(passed, url)),
elements AS (
    SELECT repo, well_formed, feed, len(passed) AS page,
        generate_subscripts(elements, 1) AS position, unnest(elements) AS doc
    FROM walk JOIN sound_pages USING (url) SEMI JOIN (FROM walk WHERE url IS NULL) USING (repo, feed)),
issue_elements AS (
    SELECT *, 0 AS copy, doc ->> 'state' AS state, doc ->> 'updated_at' AS updated_at
    FROM elements WHERE feed = 'issues'
    UNION ALL
    SELECT *, 1, 'open', doc ->> 'created_at' FROM elements WHERE feed = 'issues' AND (doc ->> 'state') = 'closed')"""

# In the next two queries, data matches as JSON but not as text. For duplicate keys, the last value takes precedence.
LANDED_COMMITS = f"""WITH RECURSIVE {PAGE_CHAINS}
SELECT {leading_date("doc ->> '$.commit.committer.date'")} AS day, repo, doc ->> 'sha' AS sha,
    json_merge_patch(doc, json_object('repo', repo))::VARCHAR AS data
FROM elements WHERE feed = 'commits' AND well_formed"""

LANDED_ISSUES = f"""WITH RECURSIVE {PAGE_CHAINS}
SELECT {leading_date("updated_at")} AS day, repo, doc ->> 'id' AS id, state, updated_at,
    doc ->> 'closed_at' AS closed_at,
    if(copy = 0, tagged,
       tagged[:-2] || ',' || (json_object('state', state, 'updated_at', doc -> 'created_at')::VARCHAR)[2:]) AS data
FROM (SELECT *, json_merge_patch(doc, json_object('repo', repo))::VARCHAR AS tagged FROM issue_elements)
WHERE well_formed"""

LANDED_REPOSITORIES = rf"""WITH {_PAGES}
SELECT doc ->> 'id' AS id, doc ->> 'full_name' AS full_name, doc ->> '$.owner.login' AS owner_login,
    doc ->> 'private' AS private, doc ->> 'description' AS description,
    regexp_replace(body, '[\r\n]', '', 'g') AS data
FROM listed JOIN answers ON url = 'https://api.forge.example/repos/' || repo
WHERE well_formed AND json_type(doc) = 'OBJECT'"""

PAGINATION_OUTCOMES = f"""WITH RECURSIVE {PAGE_CHAINS},
steps AS (
    SELECT w.*, list_contains(passed, w.url) AS again, len(s.elements) AS size,
        (SELECT count(*) FROM api_pages f WHERE f.url = w.url AND f.status <> 200) AS failures,
        CASE WHEN w.url IS NULL THEN 'complete' WHEN again THEN 'loop'
             WHEN a.url IS NULL THEN 'missing' ELSE 'bad_body' END AS ending
    FROM walk w LEFT JOIN answers a ON a.url = w.url LEFT JOIN sound_pages s ON s.url = w.url
    WHERE well_formed)
SELECT repo, feed, last(ending ORDER BY len(passed)) AS outcome, last(url ORDER BY len(passed)) AS stop_url,
    count(size) FILTER (NOT again) AS page_count,
    coalesce(sum(size) FILTER (NOT again), 0)::BIGINT AS documents,
    coalesce(sum(failures) FILTER (NOT again), 0)::BIGINT AS failed_attempts
FROM steps GROUP BY repo, feed"""

COMPACTED_COMMITS = f"""WITH {LINES}
SELECT {leading_date("doc ->> '$.commit.committer.date'")} AS day, doc ->> 'repo' AS repo,
    doc ->> 'sha' AS sha, data
FROM documents WHERE feed = 'commits' AND sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo, sha ORDER BY path, line_id) = 1"""

COMMITS_IN_WINDOWS = f"""WITH {REPOSITORY_COMMITS},
requests(request, window_start, window_end) AS (VALUES
    ('default', TIMESTAMP '2024-06-27', TIMESTAMP '2024-06-30 12:00:00'),
    ('explicit', TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31'),
    ('last_30', TIMESTAMP '2024-05-31', TIMESTAMP '2024-06-30'),
    ('zero_days', TIMESTAMP '2024-06-15', TIMESTAMP '2024-06-30 12:00:00'))
SELECT request, repo, sha, commit.committer.date AS committed_at, window_start, window_end
FROM repository_commits JOIN requests ON commit.committer.date BETWEEN window_start AND window_end"""
