"""What the rule-based corpus jobs return, in DuckDB's SQL. The tests compare the two."""

URL_VERDICTS = """
    WITH rules(host, path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    windows AS (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                               ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
              FROM (FROM windows WHERE len(phrase) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
        GROUP BY doc_id),
    lines AS (
        SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'),
                       ' ') AS normalised
        FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
              FROM texts)
        WHERE normalised <> ''),
    by_line AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (frequent) AS n_removed_lines,
               sum(length(line) + 1) FILTER (frequent) AS removed_chars
        FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS holders,
                     holders > 3 AS frequent FROM lines)
        GROUP BY doc_id),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
               length(body) - removed_chars < greatest(50, length(body) / 4) AS depleted
        FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT base_failed AND depleted IS NOT TRUE AS kept, n_removed_lines
    FROM measured"""
