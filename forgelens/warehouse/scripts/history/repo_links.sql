-- Per repository, all the edges stored so far. Run commit_parents.sql first.
SELECT repo, count(*) AS pairs FROM commit_parents GROUP BY repo
