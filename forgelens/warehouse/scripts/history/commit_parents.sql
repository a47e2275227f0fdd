-- The edges of the commit graph with the repository and the :load in which each was first seen.
-- key: sha, parent_sha
SELECT doc['sha'] AS sha, parent['sha'] AS parent_sha, min(doc['repo']) AS repo, CAST(:load AS INT) AS added_in
FROM (SELECT json_documents(data) AS docs FROM staging)
    LATERAL VIEW OUTER explode(docs) AS doc
    LATERAL VIEW explode(from_json(doc['parents'], 'array<string>')) AS element
    LATERAL VIEW explode(array(from_json(element, 'map<string, string>'))) AS parent
WHERE doc['sha'] IS NOT NULL AND parent['sha'] IS NOT NULL
GROUP BY doc['sha'], parent['sha']
