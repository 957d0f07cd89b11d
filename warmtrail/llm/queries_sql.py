"""DuckDB reference implementations for testing the corpus queries fully expressible in SQL."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS page_number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_number ORDER BY length(rule) DESC) = 1
"""

EXACT_DUPLICATES = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept, text_sha256
FROM digested
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""
