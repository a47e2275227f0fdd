-- Per repository, its commits and how many of them are merges. Run commit_parents.sql first.
WITH held AS (
    SELECT DISTINCT doc['repo'] AS repo, doc['sha'] AS sha
    FROM (SELECT json_documents(data) AS docs FROM staging) LATERAL VIEW OUTER explode(docs) AS doc
    WHERE doc['sha'] IS NOT NULL
),
merges AS (
    SELECT sha FROM commit_parents GROUP BY sha HAVING count(*) >= 2
)
SELECT held.repo, count(*) AS commits, count(merges.sha) AS merges
FROM held LEFT JOIN merges ON merges.sha = held.sha
GROUP BY held.repo
