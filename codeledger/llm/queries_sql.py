"""Brute-force DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
        ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(origin) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content != ''
), ahead AS (
    SELECT doc_id, list(number) OVER w AS numbers, list(content) OVER w AS contents
    FROM filled
    WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n] AS last_line, contents[:n] AS run
    FROM (SELECT *, generate_subscripts(numbers, 1) AS n FROM ahead)
    WHERE n = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50
), doomed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number
    FROM runs later
    WHERE EXISTS (
        FROM runs earlier WHERE earlier.run = later.run
            AND (earlier.doc_id, earlier.last_line) < (later.doc_id, later.first_line))
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN doomed USING (doc_id, number) GROUP BY ALL
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    (SELECT count(*) FROM doomed x WHERE x.doc_id = d.doc_id) AS n_lines_removed
FROM documents d LEFT JOIN kept USING (doc_id)
"""
