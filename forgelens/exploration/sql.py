"""DuckDB reference queries that produce the expected results for the exploration tests."""

from forgelens.exploration.queries import IDENTIFYING_KEYS, SELECTED_FIELDS
from forgelens.sources.sql import LINES, leading_date

_ROLES = ("author", "committer")
_ACCOUNT_FIELDS = (
    "login",
    "id",
    "node_id",
    "avatar_url",
    "url",
    "type",
    "user_view_type",
    "site_admin",
)
_LEAVES = [
    *(
        f"commit.{role}.{field}"
        for role in _ROLES
        for field in ("name", "email", "date")
    ),
    "commit.message",
    *(f"{role}.{field}" for role in _ROLES for field in _ACCOUNT_FIELDS),
]

FILE_INVENTORY = f"""WITH {LINES},
files AS (
    SELECT feed, path, loaded, if(daily, {leading_date("replace(path, '/', '-')")}, NULL) AS batch_date,
        count(data) AS line_count, count(doc) AS documents, coalesce(sum(strlen(data) + 1), 0) AS bytes
    FROM lines GROUP BY ALL)
SELECT feed, path, loaded, batch_date,
    (batch_date - (SELECT max(batch_date) FROM files e WHERE e.feed = f.feed AND e.batch_date < f.batch_date)
        - 1)::INT AS missing_days,
    line_count, documents, bytes::BIGINT AS byte_count
FROM files f"""

_MEMBERS = f"""{LINES},
members AS (
    SELECT feed, path, line_id, NULL::VARCHAR AS field, doc AS value FROM documents
    UNION ALL
    SELECT feed, path, line_id, concat_ws('.', field, member.key), member.value
    FROM (SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
          FROM members WHERE json_type(value) = 'OBJECT'))"""

FIELD_PROFILE = f"""WITH RECURSIVE {_MEMBERS}
SELECT feed, field,
    CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT line_id) AS documents, min(path) AS first_path, max(path) AS last_path
FROM members WHERE field IS NOT NULL GROUP BY ALL"""

FLAT_COMMITS = f"""
SELECT sha, node_id, repo, {", ".join(f"{leaf} AS {leaf.replace('.', '_')}" for leaf in _LEAVES)},
    parents, fetched_at
FROM commit_docs"""

COMBINED_FEEDS = f"""WITH {LINES}
SELECT feed, path, {", ".join(f"doc ->> '{key}' AS {key}" for key in IDENTIFYING_KEYS)} FROM documents"""

_SELECTED_COLUMNS = ", ".join(
    f"max(value ->> '$') FILTER (field = '{name}') AS {alias}"
    for alias, name in SELECTED_FIELDS.items()
)

INFERRED_CELLS = f"""WITH RECURSIVE {_MEMBERS},
cells AS (
    SELECT line_id, field, value, json_type(value) AS kind FROM members
    WHERE feed = 'commits' AND kind NOT IN ('OBJECT', 'NULL')),
types AS (
    SELECT field, CASE
        WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind LIKE '%BIGINT' OR kind = 'DOUBLE') THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string' END AS type
    FROM cells GROUP BY field)
SELECT line_id, path, {_SELECTED_COLUMNS},
    max(json_array_length(value)) FILTER (field = 'parents' AND kind = 'ARRAY')::INT AS parent_count,
    coalesce(list_sort(list(DISTINCT field || ':' || type) FILTER (field IS NOT NULL)), []) AS filled
FROM documents LEFT JOIN (cells JOIN types USING (field)) USING (line_id) WHERE feed = 'commits' GROUP BY ALL"""
