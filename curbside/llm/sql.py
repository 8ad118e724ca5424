"""DuckDB SQL reference implementations of selected corpus queries."""

_ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_COPIES = r"""
    WITH digests AS (
        SELECT doc_id,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
        FROM documents
    )
    SELECT doc_id,
           min(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept,
           digest AS text_sha256
    FROM digests
    WINDOW copies AS (PARTITION BY digest)
"""

URL_VERDICTS = f"""
    WITH rules(action, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_CASES}) host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
           coalesce(action, 'allow') AS verdict
    FROM urls LEFT JOIN rules
      ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
