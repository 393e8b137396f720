"""DuckDB reference queries over the input tables, for the corpus jobs that can be expressed in SQL."""

URL_VERDICTS = """
    WITH rules (name, start, verdict) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    addresses AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses LEFT JOIN LATERAL (
        SELECT name || start AS rule, verdict FROM rules
        WHERE ends_with('.' || host, '.' || name) AND starts_with(path, start)
        ORDER BY length(rule) DESC LIMIT 1) ON true"""
