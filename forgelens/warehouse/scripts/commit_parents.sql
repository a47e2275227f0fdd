-- The edges of the commit graph: one row per commit and distinct parent.
-- key: sha, parent_sha
SELECT DISTINCT doc['sha'] AS sha, parent['sha'] AS parent_sha
FROM (SELECT json_documents(data) AS docs FROM staging)
    LATERAL VIEW OUTER explode(docs) AS doc
    LATERAL VIEW explode(from_json(doc['parents'], 'array<string>')) AS element
    LATERAL VIEW explode(array(from_json(element, 'map<string, string>'))) AS parent
WHERE doc['sha'] IS NOT NULL AND parent['sha'] IS NOT NULL
