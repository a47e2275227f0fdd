"""DuckDB SQL reference implementations of the corpus reports, used by the tests to verify results."""

from forgelens.llm.queries import BLOCKED_PATTERNS, SITES

EXACT_DUPLICATES = r"""WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)"""

WORDS_WITHOUT_EARLIER_WINDOWS = r"""WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS whole FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS copied FROM windows),
covered AS (SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = f"""WITH sites(host, path, verdict) AS (VALUES {", ".join(map(str, SITES))}),
patterns AS (SELECT unnest({BLOCKED_PATTERNS}) AS pattern),
parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['name', 'path', 'query']))
    FROM pages),
urls AS (SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts),
judged AS (
    SELECT *,
        (SELECT arg_max(s, length(s.host || s.path)) FROM sites s
         WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS site,
        (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
         WHERE regexp_matches(u.host || u.path || u.query,
                              replace(replace(pattern, '*', '.*'), '^', '([^a-z0-9]|^|$)'), 'is')) AS fitting
    FROM urls u)
SELECT page_id, host, path, site.host || site.path AS rule,
    coalesce(site.verdict, if(fitting IS NULL, 'allow', 'block')) AS verdict, if(site IS NULL, fitting, NULL) AS pattern
FROM judged"""
