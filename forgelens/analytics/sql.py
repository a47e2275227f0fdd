"""DuckDB SQL reference implementations of the reports, used to compute expected results in tests."""

from forgelens.sources.sql import (
    ACCOUNTS,
    COMMITS,
    HUMAN_COMMITS,
    LATEST_ISSUES,
    REPOSITORY_COMMITS,
    REVISIONS,
    STATE_COUNTS,
    calendar,
    snapshots,
)

_YEAR = calendar("2023-07-01", "2024-06-30")

_ORDERED_REVISIONS = f"""{REVISIONS},
ordered AS (
    SELECT *, lag(state) OVER history AS previous_state, lag(names) OVER history AS previous_names
    FROM revisions WINDOW history AS (PARTITION BY id ORDER BY updated_at))"""

CLOSED_ISSUES = f"""{LATEST_ISSUES},
closed AS (
    SELECT *, (epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 3600 AS hours FROM latest_issues
    WHERE state = 'closed' AND closed_at >= created_at)"""

LABEL_ROWS = f"""WITH {REVISIONS}
SELECT id, updated_at, repo, generate_subscripts(names, 1)::INT AS position, unnest(names) AS label FROM revisions
UNION ALL SELECT id, updated_at, repo, 0, NULL FROM revisions WHERE coalesce(len(names), 0) = 0"""

LABEL_CHANGES = f"""WITH {_ORDERED_REVISIONS},
present AS (SELECT id, updated_at, repo, unnest(names) AS label FROM ordered),
past AS (SELECT id, updated_at, repo, unnest(previous_names) AS label FROM ordered)
SELECT *, 'added' AS change FROM (FROM present EXCEPT FROM past) WHERE label IS NOT NULL
UNION ALL SELECT *, 'removed' FROM (FROM past EXCEPT FROM present) WHERE label IS NOT NULL"""

STATE_PERIODS = f"""WITH {_ORDERED_REVISIONS},
numbered AS (
    SELECT *, count(*) FILTER (state IS DISTINCT FROM previous_state)
        OVER (PARTITION BY id ORDER BY updated_at) AS period
    FROM ordered),
runs AS (
    SELECT id, period, state, arg_min(repo, updated_at) AS repo, min(updated_at) AS valid_from, count(*) AS size
    FROM numbered GROUP BY id, period, state)
SELECT id, period::INT AS period, state, repo, valid_from, lead(valid_from) OVER history AS valid_to,
    size AS revisions, coalesce(state = 'open' AND lag(state) OVER history = 'closed', false) AS reopened
FROM runs WINDOW history AS (PARTITION BY id ORDER BY valid_from)"""

WEEKLY_FLOW = f"""WITH {_ORDERED_REVISIONS},
flow AS (
    SELECT repo, created_at AS moment, 'opened' AS kind FROM ordered WHERE previous_state IS NULL
    UNION ALL SELECT repo, coalesce(closed_at, updated_at), 'closed' FROM ordered
    WHERE state = 'closed' AND previous_state IS DISTINCT FROM 'closed'
    UNION ALL SELECT repo, updated_at, 'reopened' FROM ordered WHERE state = 'open' AND previous_state = 'closed')
SELECT *, (sum(opened + reopened - closed) OVER (PARTITION BY repo ORDER BY week))::BIGINT AS net_total
FROM (SELECT repo, date_trunc('week', moment)::DATE AS week, count(*) FILTER (kind = 'opened') AS opened,
          count(*) FILTER (kind = 'closed') AS closed, count(*) FILTER (kind = 'reopened') AS reopened
      FROM flow GROUP BY ALL)"""

DAILY_BACKLOG = f"""WITH {REVISIONS}
SELECT date, repo, count(*) AS issues, {STATE_COUNTS} FROM {snapshots("revisions", _YEAR)} GROUP BY date, repo"""

MONTHLY_LABEL_BACKLOG = f"""WITH {REVISIONS}
SELECT date, label, count(*) AS open_issues, count(DISTINCT repo) AS repositories
FROM (SELECT date, repo, unnest(if(len(list_distinct(names)) > 0, list_distinct(names), [NULL])) AS label
      FROM {snapshots("revisions", calendar("2023-08-01", "2024-07-01", "MONTH"))} WHERE state = 'open')
GROUP BY date, label"""

AGE_BUCKET_COUNTS = f"""WITH {REVISIONS},
at_cutoff AS (
    SELECT *, date - created_at::DATE AS days FROM {snapshots("revisions", calendar("2024-06-30", "2024-06-30"))})
SELECT repo,
    CASE WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30' WHEN days <= 90 THEN '31-90'
         WHEN days <= 365 THEN '91-365' ELSE '366+' END AS age_band,
    count(*) AS issues, count(*) FILTER (updated_at < DATE '2024-05-31') AS stale,
    count(*) FILTER (comments = 0) AS unanswered, first(id ORDER BY created_at, id) AS oldest_id
FROM at_cutoff WHERE state = 'open' GROUP BY ALL"""

CLOSE_TIMES = f"""WITH {CLOSED_ISSUES}
SELECT repo, count(*) AS issues, avg(hours) AS mean_hours, quantile_cont(hours, 0.1) AS p10_hours,
    quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM closed GROUP BY repo"""

MONTHLY_TOP_COMMITTERS = f"""WITH {HUMAN_COMMITS}
SELECT *, (rank() OVER (PARTITION BY repo, month ORDER BY commits DESC))::INT AS place,
    commits / sum(commits) OVER (PARTITION BY repo, month) AS share
FROM (SELECT repo, date_trunc('month', commit.author.date)::DATE AS month, login, count(*) AS commits
      FROM human_commits WHERE commit.author.date IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3"""

COMMIT_CONCENTRATION = f"""WITH {HUMAN_COMMITS},
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest AS so_far,
        sum(n) OVER (PARTITION BY repo) AS total
    FROM (SELECT repo, login, count(*) AS n FROM human_commits GROUP BY ALL)
    WINDOW busiest AS (PARTITION BY repo ORDER BY n DESC, login))
SELECT repo, sum(n)::BIGINT AS commits, count(*) AS committers, arg_min(login, place) AS top_login,
    max(n) / sum(n) AS top_share, min(place) FILTER (so_far * 2 >= total) AS half_committers,
    min(place) FILTER (so_far * 5 >= total * 4) AS most_committers
FROM ranked GROUP BY repo"""

COMMITS_BY_ROLE = f"""WITH {COMMITS}, {ACCOUNTS}
SELECT repo, id AS account_id, login, count(*) FILTER (author.id = id) AS authored,
    count(*) FILTER (committer.id = id) AS committed,
    count(*) FILTER (committer.id = id AND author.id = id) AS self_committed,
    count(*) FILTER (committer.id = id AND author.id <> id) AS applied_for_others
FROM (SELECT *, unnest(list_distinct([author.id, committer.id])) AS id FROM commits) JOIN accounts USING (id)
GROUP BY repo, id, login"""

COMMITTER_CLASS_TOTALS = f"""WITH {COMMITS}, {ACCOUNTS},
classed AS (
    SELECT split_part(repo, '/', 1) AS owner, repo, id,
        CASE WHEN id IS NULL THEN 'unlinked' WHEN login = 'web-flow' THEN 'web_flow'
             WHEN type = 'User' AND login IS NOT NULL THEN 'human' WHEN type = 'Bot' THEN 'bot'
             ELSE 'other' END AS class
    FROM commits LEFT JOIN accounts ON id = committer.id)
SELECT CASE grouping(owner, repo) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'all' END AS level, owner, repo,
    count(*) AS commits, count(*) FILTER (class = 'unlinked') AS unlinked,
    count(*) FILTER (class = 'web_flow') AS web_flow, count(*) FILTER (class = 'human') AS human,
    count(*) FILTER (class = 'bot') AS bot, count(*) FILTER (class = 'other') AS other,
    count(DISTINCT id) AS committers
FROM classed GROUP BY ROLLUP (owner, repo)"""

COHORT_RETENTION = f"""WITH {COMMITS},
active AS (
    SELECT *, min(month) OVER (PARTITION BY repo, author_id) AS cohort
    FROM (SELECT DISTINCT repo, author.id AS author_id, date_trunc('month', commit.committer.date)::DATE AS month
          FROM commits WHERE author.id IS NOT NULL AND commit.committer.date IS NOT NULL)),
sizes AS (SELECT repo, cohort, count(DISTINCT author_id) AS cohort_size FROM active GROUP BY ALL)
SELECT repo, cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS authors, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN sizes USING (repo, cohort) GROUP BY repo, cohort, month, cohort_size"""

ROLLING_AUTHORS = f"""WITH {COMMITS}
SELECT split_part(repo, '/', 1) AS owner, date, count(*) AS commits, count(DISTINCT author.id) AS authors
FROM commits JOIN {_YEAR} ON commit.committer.date::DATE BETWEEN date - 29 AND date
WHERE author.id IS NOT NULL GROUP BY ALL"""

LOGIN_HISTORY = f"""WITH {ACCOUNTS},
held AS (
    SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY first_seen, login))::INT AS version
    FROM (SELECT id AS account_id, login, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
          FROM sightings WHERE id IS NOT NULL AND login IS NOT NULL GROUP BY ALL))
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_seen DESC, version DESC) = 1 AS is_current,
    count(*) OVER (PARTITION BY login) > 1 AS shared
FROM held"""

VOLUME_SPIKES = f"""WITH {REPOSITORY_COMMITS},
days AS (
    SELECT *, min(day) OVER (PARTITION BY repo) AS first_day
    FROM (SELECT repo, commit.committer.date::DATE AS day, count(*) AS commits FROM repository_commits GROUP BY ALL)),
judged AS (
    SELECT d.repo, d.day, d.commits, coalesce(sum(b.commits), 0) AS total,
        28 * coalesce(sum(b.commits * b.commits), 0) - total * total AS spread
    FROM days d LEFT JOIN days b ON b.repo = d.repo AND b.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.commits >= 5 AND d.day >= d.first_day + 28 GROUP BY d.repo, d.day, d.commits)
SELECT repo, day, commits, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
FROM judged WHERE 28 * commits > total + 3 * sqrt(spread)"""

COMMIT_DELAYS = f"""WITH {COMMITS}
SELECT repo, count(*) AS commits, count(*) - count(hours) AS undated, count(*) FILTER (hours < 0) AS negative,
    count(*) FILTER (hours = 0) AS immediate, count(*) FILTER (hours > 0) AS delayed,
    quantile_cont(hours, 0.5) FILTER (hours > 0) AS p50_hours,
    quantile_cont(hours, 0.9) FILTER (hours > 0) AS p90_hours
FROM (SELECT repo, (epoch_us(commit.committer.date) - epoch_us(commit.author.date)) / 1e6 / 3600 AS hours
      FROM commits)
GROUP BY repo"""

SCORECARD = f"""WITH {COMMITS}, {LATEST_ISSUES},
described AS (
    SELECT lower(full_name) AS repo, id AS repo_id, private
    FROM (FROM repo_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY lower(full_name) ORDER BY fetched_at DESC, id) = 1),
committed AS (
    SELECT lower(repo) AS repo, count(*) AS commits, count(DISTINCT committer.id) AS committers,
        max(commit.committer.date) AS last_commit_at
    FROM commits GROUP BY 1),
issues AS (SELECT lower(repo) AS repo, {STATE_COUNTS} FROM latest_issues GROUP BY 1)
SELECT repo, repo_id, private, coalesce(commits, 0) AS commits, coalesce(committers, 0) AS committers,
    last_commit_at, coalesce(open_issues, 0) AS open_issues, coalesce(closed_issues, 0) AS closed_issues
FROM described FULL JOIN committed USING (repo) FULL JOIN issues USING (repo)"""

MISSING_PARENTS = f"""WITH {REPOSITORY_COMMITS},
named AS (SELECT repo, sha, commit, unnest(parents).sha AS parent_sha FROM repository_commits)
SELECT repo, parent_sha, count(DISTINCT sha) AS children, min(commit.committer.date) AS first_needed,
    parent_sha IN (SELECT sha FROM commit_docs) AS found_elsewhere
FROM named n
WHERE parent_sha IS NOT NULL AND NOT EXISTS (FROM commit_docs c WHERE c.repo = n.repo AND c.sha = n.parent_sha)
GROUP BY repo, parent_sha"""

FIRST_PARENT_DEPTHS = f"""WITH RECURSIVE {REPOSITORY_COMMITS},
nodes AS (SELECT repo, sha, parents[1].sha AS parent FROM repository_commits),
below AS (
    SELECT repo, sha, sha AS root_sha, 0::BIGINT AS depth, parent IS NOT NULL AS truncated
    FROM nodes n WHERE NOT EXISTS (FROM nodes p WHERE p.repo = n.repo AND p.sha = n.parent)
    UNION ALL
    SELECT n.repo, n.sha, root_sha, depth + 1, truncated
    FROM below b JOIN nodes n ON n.repo = b.repo AND n.parent = b.sha)
SELECT repo, sha, root_sha, depth, truncated FROM nodes LEFT JOIN below USING (repo, sha)"""

REACHABILITY = f"""WITH RECURSIVE {REPOSITORY_COMMITS},
links AS (
    SELECT repo, sha, generate_subscripts(parents, 1) AS position, unnest(parents).sha AS parent
    FROM repository_commits),
heads AS (
    SELECT repo, first(sha ORDER BY commit.committer.date DESC NULLS LAST, sha DESC) AS head_sha
    FROM repository_commits GROUP BY repo),
mainline(repo, sha) AS (
    FROM heads UNION SELECT repo, parent FROM mainline JOIN links USING (repo, sha) WHERE position = 1),
reached(repo, sha) AS (FROM heads UNION SELECT repo, parent FROM reached JOIN links USING (repo, sha))
SELECT c.repo, c.sha, head_sha,
    CASE WHEN m.sha IS NOT NULL THEN 'mainline' WHEN r.sha IS NOT NULL THEN 'merged' ELSE 'unreached' END AS status
FROM repository_commits c JOIN heads USING (repo)
LEFT JOIN mainline m ON m.repo = c.repo AND m.sha = c.sha
LEFT JOIN reached r ON r.repo = c.repo AND r.sha = c.sha"""

SHARED_COMMITS = f"""WITH {COMMITS},
held AS (SELECT *, count(*) OVER (PARTITION BY repo) AS size FROM (SELECT DISTINCT repo, sha FROM commit_docs))
SELECT a.repo AS repo_a, b.repo AS repo_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) FILTER (c.repo = a.repo) AS credited_a, count(*) FILTER (c.repo = b.repo) AS credited_b
FROM held a JOIN held b ON a.sha = b.sha AND a.repo < b.repo JOIN commits c ON c.sha = a.sha
GROUP BY a.repo, b.repo, a.size, b.size"""
