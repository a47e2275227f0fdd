"""DuckDB reference queries used by the tests to verify features and naive forecast errors."""

from forgelens.sources.sql import REPOSITORY_COMMITS, calendar

_LAGS = ", ".join(
    f"(lag(commit_count, {n}) OVER by_date)::DOUBLE AS commit_count_lag{n}"
    for n in (1, 2, 7, 30)
)

DAILY_FEATURES = f"""
SELECT *, (isodow(commit_date) - 1)::INT AS dow, {_LAGS}, epoch(commit_date)::DOUBLE AS commit_epoch,
    row_number() OVER (ORDER BY commit_date DESC) <= ceil(count(*) OVER () / 10) AS is_test
FROM (SELECT commit.committer.date::DATE AS commit_date, count(*) AS commit_count FROM commit_docs GROUP BY ALL)
WHERE commit_date IS NOT NULL WINDOW by_date AS (ORDER BY commit_date)"""

REPOSITORY_FEATURES = f"""WITH {REPOSITORY_COMMITS},
dates AS {calendar("2023-07-01", "2024-06-30")},
counts AS (
    SELECT repo, date, count(*) AS commits FROM repository_commits
    JOIN dates ON date = commit.committer.date::DATE GROUP BY ALL),
filled AS (
    SELECT repo, date AS commit_date, coalesce(commits, 0) AS commit_count
    FROM (SELECT repo, min(date) AS first_day FROM counts GROUP BY repo)
    JOIN dates ON date >= first_day LEFT JOIN counts USING (repo, date))
SELECT *, (isodow(commit_date) - 1)::INT AS dow, {_LAGS}
FROM filled WINDOW by_date AS (PARTITION BY repo ORDER BY commit_date)"""

NAIVE_ERRORS = f"WITH features AS ({DAILY_FEATURES})\n" + "\nUNION ALL\n".join(
    f"""SELECT {n} AS lag_rows, count(error) AS days, avg(error) AS mean_error, quantile_cont(error, 0.1) AS p10,
        quantile_cont(error, 0.5) AS p50, quantile_cont(error, 0.9) AS p90
    FROM (SELECT abs(commit_count - commit_count_lag{n}) AS error FROM features WHERE is_test)"""
    for n in (1, 2, 7, 30)
)
